"""Bounded Levenshtein distance using a banded bit-parallel algorithm.

An alignment within the limit can only use ``limit + 1`` diagonals, around those of the first and last matrix cells.
Each column of that band is stored as bit vectors of vertical deltas, and the band shifts down one row per column
(Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances").
"""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Odd multipliers that hash the first and second characters of an n-gram to 32 bits.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B], np.uint32)

# Bits per machine word. Verification is vectorised, one word per pair, while enough pairs remain undecided.
_WORD_BITS = 64
_LANES = range(8, 2049)
# Number of columns processed before decided pairs are dropped from the active lanes.
_STRIP = 32
# Number of columns covered by each set of position masks when verifying a single pair.
_LOOKED_UP = 256


def filter_candidate_pairs(
    texts: Sequence[str], left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the indices ``i`` where ``texts[left[i]]`` may be within ``limits[i]`` edits of ``texts[right[i]]``.

    The filter has no false negatives. A substitution adds or removes at most ``2 * n`` n-grams in total, and an
    insertion or deletion one fewer, which bounds how many n-gram counts change parity. Unigrams are selective enough
    for prose. Texts that differ only in digits have too few distinct unigrams, so bigrams are also checked if the
    remaining pairs outnumber the texts.
    """
    lengths = np.array([len(text) for text in texts])
    length_diffs = np.abs(lengths[left] - lengths[right])
    candidates = np.flatnonzero(length_diffs <= limits)
    for n, pair_threshold in ((1, 0), (2, len(texts))):
        if len(candidates) > pair_threshold:
            parities, left_idx, right_idx = (
                _compute_ngram_parities(texts, lengths, n).T.copy(),
                left[candidates],
                right[candidates],
            )
            bit_flips = np.sum(
                [
                    np.bitwise_count(word[left_idx] ^ word[right_idx])
                    for word in parities
                ],
                axis=0,
                dtype=np.int16,
            )
            candidates = candidates[
                bit_flips <= 2 * n * limits[candidates] - length_diffs[candidates]
            ]
    return candidates


def _compute_ngram_parities(
    texts: Sequence[str], lengths: np.ndarray, n: int
) -> np.ndarray:
    """Hash each padded text's n-grams into 256 buckets and pack the count parities into a row of four uint64s."""
    code_points = np.frombuffer(
        f" {'  '.join(texts)}{' ' * n}".encode("utf-32-le"), np.uint32
    )
    hashes = sum(
        code_points[offset : len(code_points) - n + 1 + offset]
        * _HASH_MULTIPLIERS[offset]
        for offset in range(n)
    )
    buckets = np.arange(0, 256 * len(texts), 256).repeat(lengths + 2)
    buckets += hashes >> 24
    parities = np.bincount(buckets, minlength=256 * len(texts)).astype(np.uint8) & 1
    return np.packbits(parities).view(np.uint64).reshape(-1, 4)


def within_edit_distance_batch(
    pairs: Sequence[tuple[str, str]], limits: Sequence[int]
) -> np.ndarray:
    """Evaluate ``within_edit_distance`` for each pair and its limit."""
    pairs, limits = [_strip_common_affixes(*pair) for pair in pairs], np.array(
        limits, np.int64
    )
    min_lengths, max_lengths = (
        np.array([len(pair[side]) for pair in pairs], np.int64) for side in (0, 1)
    )
    within_limit = max_lengths <= limits
    undecided = ~within_limit & (max_lengths - min_lengths <= limits)
    batchable = np.flatnonzero(undecided & (max_lengths - min_lengths < _WORD_BITS))
    for lanes in np.array_split(
        batchable[np.argsort(min_lengths[batchable])], len(batchable) // _LANES[-1] + 1
    ):
        if len(lanes) in _LANES:
            within_limit[lanes], unfinished = _within_single_word_band(
                [pairs[lane] for lane in lanes], limits[lanes]
            )
            undecided[lanes] = unfinished | ~within_limit[lanes] & (
                limits[lanes] >= _WORD_BITS
            )
    for index in np.flatnonzero(undecided):
        within_limit[index] = within_edit_distance(*pairs[index], int(limits[index]))
    return within_limit


def within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``limit``.

    The band starts narrow and widens, so runtime scales with length times the actual distance rather than the limit.
    """
    if abs(len(first) - len(second)) > limit:
        return False
    shorter, longer = _strip_common_affixes(first, second)
    band_limit = len(longer) - len(shorter) + 4 * _WORD_BITS
    while not _within_band(shorter, longer, min(band_limit, limit)):
        if band_limit >= limit:
            return False
        band_limit *= 4
    return True


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Return (shorter, longer) with the common prefix and suffix removed, which preserves the edit distance."""
    shorter, longer = sorted((first, second), key=len)
    prefix_len = bisect_left(
        range(1, len(shorter) + 1),
        True,
        key=lambda size: not longer.startswith(shorter[:size]),
    )
    suffix_len = bisect_left(
        range(1, len(shorter) - prefix_len + 1),
        True,
        key=lambda size: not longer.endswith(shorter[-size:]),
    )
    return (
        shorter[prefix_len : len(shorter) - suffix_len],
        longer[prefix_len : len(longer) - suffix_len],
    )


def _next_column(match_mask, vert_pos, vert_neg, band_mask):
    """Return this column's zero diagonal delta mask and the next column's positive and negative vertical deltas.

    Accepts Python ints or uint64 arrays.
    """
    diag_zero = (
        ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
    ) & band_mask
    horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
    horiz_neg = diag_zero & vert_pos
    diag_shifted = diag_zero >> 1
    return (
        diag_zero,
        horiz_neg | band_mask ^ (diag_shifted | horiz_pos),
        diag_shifted & horiz_pos,
    )


def _within_band(shorter: str, longer: str, limit: int) -> bool:
    """Check one pair against ``limit``, exiting early once the last cell's non-decreasing diagonal exceeds it."""
    distance = len(longer) - len(shorter)
    padding = (limit - distance) // 2
    band_mask = (2 << limit) - 1
    target_bit = 1 << padding + distance
    padded = " " * padding + longer
    # Extend the matrix above the first row with negative vertical deltas, so values decrease towards that row.
    vert_neg = (1 << padding) - 1
    vert_pos = band_mask ^ vert_neg
    for start in range(0, len(shorter), _LOOKED_UP):
        chunk = shorter[start : start + _LOOKED_UP]
        position_masks = _build_position_masks(
            "".join(set(chunk)), padded[start : start + _LOOKED_UP + limit]
        )
        for column, char in enumerate(chunk):
            diag_zero, vert_pos, vert_neg = _next_column(
                position_masks[char] >> column, vert_pos, vert_neg, band_mask
            )
            if not diag_zero & target_bit and (distance := distance + 1) > limit:
                return False
    return True


def _build_position_masks(alphabet: str, text: str) -> dict[str, int]:
    """Map each character in ``alphabet`` to a bitmask of its positions in ``text``."""
    alphabet_codes, text_codes = (
        np.frombuffer(string.encode("utf-32-le"), np.uint32)
        for string in (alphabet, text)
    )
    masks = np.packbits(
        alphabet_codes[:, None] == text_codes, axis=1, bitorder="little"
    )
    return {
        char: int.from_bytes(row.tobytes(), "little")
        for char, row in zip(alphabet, masks, strict=True)
    }


def _within_single_word_band(
    pairs: Sequence[tuple[str, str]], limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Check (shorter, longer) pairs in a 64-bit band. Return boolean masks of within-limit and unfinished pairs."""
    lengths, distances = np.array(
        [(len(shorter), len(longer) - len(shorter)) for shorter, longer in pairs]
    ).T
    padding = (_WORD_BITS - 1 - distances) // 2
    padded = [
        (shorter, " " * pad_len + longer)
        for (shorter, longer), pad_len in zip(pairs, padding.tolist(), strict=True)
    ]
    target_bits, vert_neg = (
        1 << (padding + distances).astype(np.uint64),
        (1 << padding.astype(np.uint64)) - 1,
    )
    vert_pos, band_mask, lanes, start = (
        ~vert_neg,
        np.uint64(2**_WORD_BITS - 1),
        np.arange(len(pairs)),
        0,
    )

    def get_code_points(side: int, width: int) -> np.ndarray:
        chunks = [padded[lane][side][start : start + width] for lane in lanes.tolist()]
        return np.array(chunks, f"U{width}").view(np.uint32).reshape(-1, width)

    while len(lanes) in _LANES:
        matches = (
            sliding_window_view(
                get_code_points(1, _STRIP + _WORD_BITS - 1), _WORD_BITS, axis=1
            )
            == get_code_points(0, _STRIP)[:, :, None]
        )
        match_masks = (
            np.packbits(matches, bitorder="little").view("<u8").reshape(-1, _STRIP).T
        )
        diag_zero = np.empty(match_masks.shape, np.uint64)
        for column, match_mask in enumerate(match_masks):
            diag_zero[column], vert_pos, vert_neg = _next_column(
                match_mask, vert_pos, vert_neg, band_mask
            )
        in_bounds = start + np.arange(_STRIP)[:, None] < lengths[lanes]
        distances[lanes] += (in_bounds & (diag_zero & target_bits == 0)).sum(axis=0)
        start += _STRIP
        is_active = (start < lengths[lanes]) & (distances[lanes] <= limits[lanes])
        lanes, target_bits, vert_pos, vert_neg = (
            array[is_active] for array in (lanes, target_bits, vert_pos, vert_neg)
        )
    unfinished = np.isin(np.arange(len(pairs)), lanes)
    return ~unfinished & (distances <= limits), unfinished
