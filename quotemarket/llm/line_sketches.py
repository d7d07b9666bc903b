"""Prune lines that cannot have a near-duplicate in their bucket, comparing sketches instead of texts.

Most segment matches are false positives. A line's sketch uses a few bits per character to store the parities of its
6-gram counts. A substitution flips at most 12 bits and an insertion or deletion 11, so there are no false negatives.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from quotemarket.llm.shared_segments import batch_by_length
from quotemarket.llm.varints import to_binary_array
from quotemarket.sources.files import union_snapshots
from quotemarket.sources.workspace import TemporaryCheckpoints, checkpoint

# False positives grow faster than the line count, and each is shuffled with a sketch. Buckets are therefore processed
# in passes of about this many memberships per line, so a pass needs as much disk as the lines' keys did.
# LEAST_TURN is the minimum target number of memberships per pass.
MEMBERSHIPS_PER_LINE = 4
LEAST_TURN = 2**22

_FLIPS_PER_EDIT = 12
_MIN_BITS = 128
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32
)
_PAIRS_PER_BATCH = 2**16
_WORDS_PER_BATCH = 2**17

EditLimitFn = Callable[[np.ndarray], np.ndarray]


def screened(memberships: DataFrame, lines: DataFrame, edits: EditLimitFn) -> DataFrame:
    """Filter the ``find_shared_buckets`` output for ``lines`` to members that may have a near-duplicate in the bucket.

    ``edits`` maps line lengths to maximum edit distances. Each bucket's id is its smallest member. Large buckets pass
    through unchanged, so no task has to hold one. The result is checkpointed and does not read either input again.
    """
    sketches = lines.select("member", "text").mapInArrow(
        _compute_sketches, "member bigint, length int, sketch binary"
    )
    small = memberships.where("not large")
    large = memberships.where("large").drop("large")
    if (count := small.count()) <= LEAST_TURN or count <= (
        pass_size := MEMBERSHIPS_PER_LINE * lines.count()
    ):
        return checkpoint(_with_partners(small, sketches, edits).unionByName(large))
    num_passes = math.ceil(count / max(pass_size, LEAST_TURN))
    with TemporaryCheckpoints() as checkpoints:
        sketches, pass_id = checkpoints.add(sketches), pmod(
            xxhash64("bucket"), lit(num_passes)
        )
        candidates = [
            checkpoint(_with_partners(small.where(pass_id == i), sketches, edits))
            for i in range(num_passes)
        ]
    return union_snapshots([*candidates, checkpoint(large)])


def _with_partners(
    memberships: DataFrame, sketches: DataFrame, edits: EditLimitFn
) -> DataFrame:
    deduplicated = (
        memberships.repartition("member")
        .groupBy("member", "bucket")
        .agg(F.max("active").alias("active"))
    )
    partitioned = (
        deduplicated.join(sketches, "member")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(
        partial(_screen_memberships, edits),
        "member bigint, bucket bigint, active boolean",
    )


def sketch(texts: Sequence[str]) -> np.ndarray:
    """Compute a parity sketch, as a row of bytes, for each text. All texts must have the same length.

    XORing the two halves of a sketch gives the sketch of half the size.
    """
    # Longer lines repeat more n-grams, so they need more bits per character to be distinguishable.
    length = len(texts[0])
    num_bits = max(1 << int(0.6 * length**1.15).bit_length(), _MIN_BITS)
    hashes = np.frombuffer("".join([*texts, "     "]).encode("utf-32-le"), np.uint32)
    for offset, multiplier in zip((1, 2, 2), _HASH_MULTIPLIERS, strict=False):
        hashes = hashes[:-offset] * multiplier + hashes[offset:]
    hashes *= _HASH_MULTIPLIERS[-1]
    bit_positions = ((hashes ^ hashes >> 16) & num_bits - 1).reshape(
        len(texts), length
    )[:, :-5]
    counts = np.zeros(len(texts) * num_bits, np.uint8)
    np.add.at(
        counts,
        (bit_positions + np.arange(len(texts))[:, None] * num_bits).ravel(),
        np.uint8(1),
    )
    return np.packbits(counts & 1).reshape(len(texts), -1)


class Sketches:
    """Parity sketches and text lengths for a batch of lines."""

    def __init__(self, sketches: Sequence[bytes], lengths: np.ndarray):
        self._words = np.frombuffer(b"".join(sketches), np.uint64)
        self._lengths = lengths
        self._sizes = np.fromiter(map(len, sketches), np.int64) // 8
        self._starts = self._sizes.cumsum() - self._sizes

    def plausible(
        self, left: np.ndarray, right: np.ndarray, edits: EditLimitFn
    ) -> np.ndarray:
        """Return the indices ``i`` for which lines ``left[i]`` and ``right[i]`` may be near-duplicates."""
        left_lengths = self._lengths[left]
        right_lengths = self._lengths[right]
        max_edits = edits(np.minimum(left_lengths, right_lengths))
        length_diffs = np.abs(left_lengths - right_lengths)
        pairs = np.flatnonzero(length_diffs <= max_edits)
        return pairs[
            self._flips(left[pairs], right[pairs])
            <= _FLIPS_PER_EDIT * max_edits[pairs] - length_diffs[pairs]
        ]

    def _flips(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distance of each sketch pair. Candidates' sketch sizes differ by at most a factor of 2."""
        sizes = np.minimum(self._sizes[left], self._sizes[right])
        distances = np.empty(len(left), np.int64)
        for size in np.unique(sizes):
            words = sliding_window_view(self._words, size)
            pairs = np.flatnonzero(sizes == size)
            for chunk in np.array_split(
                pairs, len(pairs) * size // _WORDS_PER_BATCH + 1
            ):
                diff_bits = (
                    words[self._starts[left[chunk]]] ^ words[self._starts[right[chunk]]]
                )
                for lines in (left[chunk], right[chunk]):
                    is_double_size = self._sizes[lines] > size
                    diff_bits[is_double_size] ^= words[
                        self._starts[lines[is_double_size]] + size
                    ]
                distances[chunk] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sketch_groups = [sketch(texts) for _, texts in batch_by_length([batch])]
        counts, sizes = np.transpose([group.shape for group in sketch_groups])
        offsets = np.cumulative_sum(sizes.repeat(counts), include_initial=True)
        sketches = to_binary_array(np.concatenate(sketch_groups, axis=None), offsets)
        yield pa.record_batch(
            {
                "member": batch["member"],
                "length": pc.utf8_length(batch["text"]),
                "sketch": sketches,
            }
        )


def _screen_memberships(
    edits: EditLimitFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in filter(len, _rebatch_by_bucket(batches)):
        candidates = rows.select(["member", "bucket", "active"]).filter(
            _has_candidate_match(rows, edits)
        )
        _, starts, bucket_idx, _ = np.unique_all(candidates["bucket"].to_numpy())
        yield candidates.set_column(
            1,
            "bucket",
            np.minimum.reduceat(candidates["member"].to_numpy(), starts)[bucket_idx],
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = (
            rows["bucket"].to_numpy().searchsorted(rows["bucket"][-1].as_py())
        )
        pending = [rows[last_bucket_start:]]
        yield rows[:last_bucket_start]
    yield from pending


def _has_candidate_match(rows: pa.RecordBatch, edits: EditLimitFn) -> np.ndarray:
    """Return a mask of the members that have a candidate match in their bucket.

    Each member probes its bucket at increasing offsets, wrapping around, and stops once matched, so near-duplicates
    exit early.
    """
    _, starts, bucket_idx, sizes = np.unique_all(rows["bucket"].to_numpy())
    starts = starts[bucket_idx]
    sizes = sizes[bucket_idx]
    active = rows["active"].to_numpy(zero_copy_only=False)
    sketches = Sketches(
        rows["sketch"].to_numpy(zero_copy_only=False),
        rows["length"].to_numpy().astype(np.int64),
    )
    has_match = np.zeros(len(rows), bool)
    pending = np.arange(len(rows))
    next_offset = 1
    while len(pending := pending[~has_match[pending] & (sizes[pending] > next_offset)]):
        offsets = next_offset + np.arange(
            min(next_offset, _PAIRS_PER_BATCH // len(pending) + 1)
        )
        probes = pending[:, None]
        candidates = (
            starts[probes] + (probes - starts[probes] + offsets) % sizes[probes]
        )
        is_valid_pair = (offsets < sizes[probes]) & (
            active[probes] | active[candidates]
        )
        left = pending.repeat(is_valid_pair.sum(axis=1))
        right = candidates[is_valid_pair]
        matches = sketches.plausible(left, right, edits)
        has_match[left[matches]] = has_match[right[matches]] = True
        next_offset += len(offsets)
    return has_match
