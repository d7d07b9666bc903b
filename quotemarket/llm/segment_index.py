"""Generate index keys for a line's segments and probe keys for its substrings.

A long substring is represented by one of its n-grams, its *anchor*. The anchor depends only on the substring's
characters, and adjacent substrings usually share it (Groot Koerkamp and Pibiri, "The Mod-Minimizer"). This gives about
one key per three characters while still guaranteeing that equal substrings match.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from quotemarket.llm.key_exchange import KeyBatch

ALL_LENGTHS = range(2**31)

_NGRAM_SIZE = 16
_MIN_PIECE_LENGTH = 4
_HASH_MULTIPLIERS = [
    np.uint32(xxh32_intdigest(bytes([span])) | 1) for span in range(_NGRAM_SIZE)
]
_HASH_MULTIPLIER_64 = np.uint64(xxh3_64_intdigest(b"") | 1)
_SEGMENT_GROUPS = 8
_CACHED_LENGTHS = 2048


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold for near-duplicate lines.

    Allows one edit per ``chars_per_edit`` characters of the shorter line, capped at ``max_edits`` if set.
    """

    max_edits: int | None = None
    chars_per_edit: int = 20

    def __post_init__(self):
        if (self.max_edits or 0) < 0 or self.chars_per_edit < 2:
            raise ValueError(
                "max_edits must not be negative, and chars_per_edit must be at least 2"
            )

    def edits(self, length):
        """Return the number of edits allowed for the shorter line's length, given as a scalar or an array."""
        edits = length // self.chars_per_edit
        return edits if self.max_edits is None else np.minimum(edits, self.max_edits)


class Probes(NamedTuple):
    """Anchor lookup offsets (``starts``), split into groups of ``sizes``. A group's seed selects the index it probes.

    ``segments`` holds the position in ``starts`` of each of the line's own segments. The representation is compact
    because a worker caches probes for thousands of line lengths.
    """

    width: int
    starts: np.ndarray
    seeds: np.ndarray
    sizes: np.ndarray
    segments: np.ndarray


class SegmentIndex:
    """Index of lines whose length is in ``lengths``, partitioned by length band and group of adjacent segments.

    Lines in a band use the same segment width, aligned to the start of the line. One probe therefore covers several
    lengths and segments, and the probe count grows with line length rather than quadratically with the allowed edits.
    """

    def __init__(
        self,
        tolerance: EditTolerance,
        lengths: range = ALL_LENGTHS,
        probe_cache: dict | None = None,
    ):
        self._tolerance = tolerance
        self._lengths = lengths
        self._probes: dict[int, list[Probes]] = (
            {} if probe_cache is None else probe_cache
        )

    def probes(self, length: int) -> list[Probes]:
        """Return the probes, per length band, that find all near-duplicates no longer than a line of this length."""
        if length in self._probes:
            return self._probes[length]
        min_length = max(length - self._tolerance.edits(length), self._lengths.start)
        candidate_lengths = np.arange(min_length, min(length + 1, self._lengths.stop))
        candidate_lengths = candidate_lengths[
            self._tolerance.edits(candidate_lengths)
            >= np.maximum(length - candidate_lengths, 1)
        ]
        probes = []
        while len(candidate_lengths):
            band = _band(int(candidate_lengths[0]))
            probes.append(
                self._probes_for(
                    length, band, candidate_lengths[candidate_lengths <= band[-1]]
                )
            )
            candidate_lengths = candidate_lengths[candidate_lengths > band[-1]]
        if length < _CACHED_LENGTHS:
            self._probes[length] = probes
        return probes

    def _probes_for(
        self, length: int, band: np.ndarray, candidate_lengths: np.ndarray
    ) -> Probes:
        """Build the probes for one length band.

        Some segment ``i`` must match with at most ``i`` edits before it and the rest after, which bounds its shift.
        """
        segment_counts = self._tolerance.edits(band) + 1
        width = int((band // segment_counts).min())
        group_size = int(segment_counts[0]) // _SEGMENT_GROUPS + 1
        edits = self._tolerance.edits(candidate_lengths)
        length_diffs = length - candidate_lengths
        segments = np.arange(edits[-1] + 1)
        min_starts = segments * width + np.maximum(
            -segments, (length_diffs - edits).min() + segments
        )
        max_starts = segments * width + np.minimum(
            segments, (length_diffs + edits).max() - segments
        )

        min_starts = np.minimum.reduceat(min_starts, segments[::group_size])
        sizes = (
            np.minimum(
                np.maximum.reduceat(max_starts, segments[::group_size]), length - width
            )
            - min_starts
            + 1
        )
        sizes += width - min(width, _NGRAM_SIZE)
        shifts = sizes.cumsum() - sizes - min_starts
        seeds = np.array(
            [
                xxh3_64_intdigest(f"{band[0]} {group}".encode())
                for group in range(len(sizes))
            ],
            np.uint64,
        )
        own_segments = segments if length_diffs[-1] == 0 else segments[:0]
        starts = (np.arange(sizes.sum()) - shifts.repeat(sizes)).astype(
            np.min_scalar_type(length)
        )
        return Probes(
            width,
            starts,
            seeds,
            sizes,
            own_segments * width + shifts[own_segments // group_size],
        )

    def keys(self, lines: Sequence[str]) -> list[KeyBatch]:
        """Return keys and line indices, per band, for equal-length lines. A line's own segments are marked active."""
        length = len(lines[0])
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        line_indices = np.arange(len(lines))[:, None]
        key_batches = []
        hash_cache = {}
        for width, band_probes in groupby(self.probes(length), attrgetter("width")):
            ngram_size = min(width, _NGRAM_SIZE)
            is_anchor = np.zeros((len(lines), length), bool)
            if ngram_size not in hash_cache:
                hash_cache[ngram_size] = _hash_substrings(
                    code_points, ngram_size - ngram_size // 2
                )
            anchors = _find_anchors(code_points, width, ngram_size)
            half_hashes = hash_cache[ngram_size]
            is_anchor.ravel()[anchors] = True
            for _, starts, seeds, sizes, segments in band_probes:
                probe_mask = is_anchor.take(starts, axis=1, mode="clip").ravel()
                probe_indices = probe_mask.nonzero()[0]
                rows = probe_indices // len(starts)
                columns = probe_indices - rows * len(starts)

                positions = rows * length + starts.take(columns, mode="clip")
                hashes = (
                    half_hashes.take(positions, mode="clip").astype(np.uint64) << 32
                )
                hashes |= half_hashes[ngram_size // 2 :].take(positions, mode="clip")
                hashes ^= seeds.repeat(sizes).take(columns, mode="clip")
                segment_starts = (
                    line_indices * length + np.arange(len(segments)) * width
                )
                active = np.zeros(len(probe_mask), bool)
                active[
                    line_indices * len(starts)
                    + segments
                    + anchors.take(segment_starts)
                    - segment_starts
                ] = True
                key_batches.append(
                    KeyBatch(
                        (hashes * _HASH_MULTIPLIER_64).view(np.int64),
                        rows,
                        active.take(probe_indices, mode="clip"),
                    )
                )
        return key_batches


def _band(length: int) -> np.ndarray:
    """Return the band of lengths that share this length's three most significant bits."""
    size = 1 << max(length.bit_length() - 3, 0)
    return np.arange(size) + length - length % size


def _hash_substrings(code_points: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of the given width."""
    hashes, span = code_points, 1
    while step := min(span, width - span):
        extended_hashes = hashes[:-step] * _HASH_MULTIPLIERS[span]
        extended_hashes += hashes[step:]
        hashes, span = extended_hashes, span + step
    return hashes


def _find_anchors(code_points: np.ndarray, width: int, ngram_size: int) -> np.ndarray:
    """Return the start position of each substring's anchor (its mod-minimizer).

    Within the substring, this is the offset of the leftmost minimal t-mer modulo the number of candidate n-grams.
    """
    num_candidates = width - ngram_size + 1
    if num_candidates == 1:
        return np.arange(len(code_points) - width + 1)
    tmer_size = _MIN_PIECE_LENGTH + (ngram_size - _MIN_PIECE_LENGTH) % num_candidates
    ranks = _hash_substrings(code_points, tmer_size) * _HASH_MULTIPLIERS[0] >> 16
    dtype, position_bits = (
        (np.uint32, 16) if len(code_points) <= 2**16 else (np.uint64, 48)
    )
    positions = np.arange(len(ranks), dtype=dtype)
    minimizers = ranks.astype(dtype, copy=False) << position_bits | positions
    span = tmer_size
    while step := min(span - tmer_size + 1, width - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    minimizers &= 2**position_bits - 1
    offsets = minimizers - positions[: len(minimizers)]
    offsets //= num_candidates
    offsets *= num_candidates
    minimizers -= offsets
    return minimizers.astype(np.intp)
