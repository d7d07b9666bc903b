"""Variable-length integer encoding: seven bits per byte, with a continuation bit on all but a value's last byte."""

import numpy as np
import pyarrow as pa


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode int64 values, returning the bytes and the n + 1 boundary offsets. Negative values take ten bytes."""
    sizes = np.ones(len(values), np.int64)
    leading_bytes = []
    indices = np.flatnonzero(values.view(np.uint64) > 127)
    high_bits = values.view(np.uint64)[indices] >> 7
    while len(indices):
        sizes[indices] += 1
        leading_bytes.append((indices, high_bits))
        indices = indices[high_bits > 127]
        high_bits = high_bits[high_bits > 127] >> 7
    offsets = np.cumulative_sum(sizes, include_initial=True)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[1:] - 1] = values.astype(np.uint8) & 127
    for offset_from_end, (indices, high_bits) in enumerate(leading_bytes, start=2):
        data[offsets[indices + 1] - offset_from_end] = high_bits.astype(np.uint8) | 128
    return data, offsets


def decode(data: np.ndarray) -> np.ndarray:
    """Decode an array of varint bytes into int64 values."""
    end_positions = np.flatnonzero(data < 128)
    continuation_positions = np.flatnonzero(data > 127)
    values = data[end_positions].astype(np.int64)
    if len(continuation_positions):
        value_indices = continuation_positions - np.arange(len(continuation_positions))
        np.add.at(
            values,
            value_indices,
            (data[continuation_positions] & 127).astype(np.int64)
            << 7 * (end_positions[value_indices] - continuation_positions),
        )
    return values


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array whose values are the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encode_records(fields: list[np.ndarray], group_ids: np.ndarray) -> pa.BinaryArray:
    """Encode records as one binary value per group. ``group_ids`` holds each record's group, ascending from 0."""
    data, offsets = encode(np.column_stack(fields).ravel())
    return to_binary_array(
        data,
        offsets[
            len(fields)
            * np.cumulative_sum(np.bincount(group_ids), include_initial=True)
        ],
    )


def decode_records(values: list[bytes], num_fields: int) -> tuple[np.ndarray, ...]:
    """Decode the output of ``encode_records`` into the group IDs followed by one array per field."""
    data = np.frombuffer(b"".join(values), np.uint8)
    group_ids = np.repeat(np.arange(len(values)), [len(value) for value in values])[
        data < 128
    ]
    return group_ids[::num_fields], *decode(data).reshape(-1, num_fields).T
