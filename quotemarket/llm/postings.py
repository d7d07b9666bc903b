"""Build and read one shard of an inverted index: compressed postings lists split into independently readable blocks.

A shard numbers its documents by ascending length, so a posting can only outscore earlier postings in its block if it
has a higher term frequency. These few postings, the *peaks*, give the exact block-max score for any BM25 parameters
and for any corpus that includes the shard.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemarket.llm import varints

BLOCK_POSTINGS = 64

# UTF-8 byte translation table: lowercases A-Z, maps term separators to spaces and leaves other bytes unchanged.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def build_inverted_index(
    doc_ids: Sequence[int], texts: Sequence[bytes]
) -> list[pa.RecordBatch]:
    """Build a shard: one row with the ``doc_ids`` and ``lengths`` of documents that have terms, plus one per ``term``.

    Each term row holds ``df`` (document frequency), ``postings`` (document gaps and term frequencies), ``skips`` (each
    block's last document and size in bytes) and ``peaks`` (document and frequency). Returns an empty list if there are
    no terms.
    """
    tokens = pc.split_pattern(
        pa.array([text.translate(_NORMALISATION_TABLE) for text in texts], pa.binary()),
        b" ",
    )
    is_term = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_term).dictionary_encode()
    if not len(encoded):
        return []
    rows = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
    lengths = np.bincount(rows)
    order = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    local_ids = np.zeros(len(lengths), np.int64)
    local_ids[order] = np.arange(len(order))

    pairs, frequencies = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | local_ids[rows],
        return_counts=True,
    )
    postings_columns = _compress_postings(pairs >> 32, pairs & 0xFFFFFFFF, frequencies)
    doc_columns = {
        "doc_ids": [np.array(doc_ids, np.int64)[order]],
        "lengths": [lengths[order]],
    }
    return [
        pa.record_batch(doc_columns),
        pa.record_batch({"term": encoded.dictionary, **postings_columns}),
    ]


def _compress_postings(
    term_ids: np.ndarray, docs: np.ndarray, frequencies: np.ndarray
) -> dict[str, pa.Array]:
    doc_frequencies = np.bincount(term_ids)
    term_bounds = np.cumulative_sum(doc_frequencies, include_initial=True)
    is_block_start = (
        np.arange(len(term_ids)) - term_bounds[term_ids]
    ) % BLOCK_POSTINGS == 0
    block_bounds = np.append(np.flatnonzero(is_block_start), len(term_ids))

    gaps = np.where(is_block_start, docs, np.diff(docs, prepend=0))
    data, offsets = varints.encode(np.column_stack([gaps, frequencies]).ravel())
    running_max = np.maximum.accumulate(is_block_start.cumsum() << 32 | frequencies)
    peaks = np.flatnonzero(np.diff(running_max, prepend=0))
    return {
        "df": pa.array(doc_frequencies),
        "postings": varints.to_binary_array(data, offsets[2 * term_bounds]),
        "skips": varints.encode_records(
            [docs[block_bounds[1:] - 1], np.diff(offsets[2 * block_bounds])],
            term_ids[block_bounds[:-1]],
        ),
        "peaks": varints.encode_records(
            [docs[peaks], frequencies[peaks]], term_ids[peaks]
        ),
    }


class Shard:
    """Reader for a subset of ``build_inverted_index`` rows. Postings lists and blocks are numbered in row order."""

    def __init__(self, rows: pa.Table):
        doc_rows = rows.filter(pc.is_null(rows["term"]))
        term_rows = rows.filter(pc.is_valid(rows["term"]))
        self.doc_ids, self.lengths = (
            doc_rows[name][0].values.to_numpy() for name in ("doc_ids", "lengths")
        )
        self.lists = {
            term: list_id for list_id, term in enumerate(term_rows["term"].to_pylist())
        }

        list_ids, last_docs, self._sizes = varints.decode_records(
            term_rows["skips"].to_pylist(), 2
        )
        self.first_blocks = np.searchsorted(list_ids, np.arange(len(term_rows) + 1))
        self._block_ends, self._offsets = (
            list_ids << 32 | last_docs,
            self._sizes.cumsum() - self._sizes,
        )
        self._postings = np.frombuffer(
            b"".join(term_rows["postings"].to_pylist()), np.uint8
        )
        self._peaks = varints.decode_records(term_rows["peaks"].to_pylist(), 2)

    def peaks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block, document and frequency of every posting that could score highest in its block."""
        list_ids, docs, frequencies = self._peaks
        return self.blocks_at(list_ids, docs), docs, frequencies

    def blocks_at(self, list_ids: np.ndarray | int, docs: np.ndarray) -> np.ndarray:
        """Return the block that would contain each document, or -1 past the end of the list, without decompressing."""
        blocks = self._block_ends.searchsorted(list_ids << 32 | docs)
        return np.where(blocks < self.first_blocks[list_ids + 1], blocks, -1)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the documents and term frequencies in one or more blocks."""
        sizes = self._sizes[blocks]
        starts = sizes.cumsum() - sizes
        data = self._postings[
            (self._offsets[blocks] - starts).repeat(sizes) + np.arange(sizes.sum())
        ]
        gaps, frequencies = varints.decode(data).reshape(-1, 2).T
        counts = np.add.reduceat(data < 128, starts) // 2
        first_postings = counts.cumsum() - counts
        cumulative_gaps = gaps.cumsum()
        return (
            cumulative_gaps
            - (cumulative_gaps[first_postings] - gaps[first_postings]).repeat(counts),
            frequencies,
        )
