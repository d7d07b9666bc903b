"""Build gradient and Hessian histograms by leaf, feature and bin, for several features at once.

The cost of accumulating a row is independent of the number of cells, so features are *bundled*: each row is added once
to the bundle's joint histogram, whose marginals are the per-feature histograms. Mutually exclusive flags, such as
one-hot indicators, are first merged into a single categorical feature (a *choice*). Trees that share gradients are
bundled too: each row is added once under its *combination* of leaves. All results are exact.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from math import prod
from typing import NamedTuple

import numpy as np

# With fewer rows per cell, marginalising a joint histogram costs more than bundling saves.
_MIN_ROWS_PER_CELL = 2
_MAX_BUNDLE_CELLS = 2048
# A flag has an unset bin, a set bin and optionally an empty bin below them. A merged feature must fit in one byte.
_FLAG_SIZES = (2, 3)
_FLAGS_PER_CHOICE = range(3, 256)
# A group of trees is accumulated jointly if that is cheaper and its leaf combinations stay within the limit.
_TREES_PER_GROUP = 4
_MAX_COMBINATIONS = 2**13


class LeafAssignments(NamedTuple):
    """The ``rows`` in a tree's open leaves, those leaves' contiguous ``slots``, and the tree's ``features``."""

    rows: np.ndarray
    slots: np.ndarray
    features: Sequence[int]


def bundles(
    sizes: Sequence[int], features: Sequence[int], cells: int
) -> list[tuple[int, ...]]:
    """Greedily pack features into bundles, each with a single feature or at most ``cells`` bin combinations."""
    groups: list[list[int]] = []
    capacities: list[int] = []
    for feature in sorted(features, key=sizes.__getitem__, reverse=True):
        group_idx = next(
            (i for i, capacity in enumerate(capacities) if capacity >= sizes[feature]),
            len(capacities),
        )
        if group_idx == len(capacities):
            groups.append([])
            capacities.append(cells)
        groups[group_idx].append(feature)
        capacities[group_idx] //= sizes[feature]
    return [tuple(reversed(group)) for group in groups]


def choices(
    columns: Sequence[np.ndarray], sizes: Sequence[int]
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield runs of mutually exclusive flags with the 1-based index of each row's set flag, or 0 if none is set."""
    flags, codes = [], None
    for feature, (column, size) in enumerate(zip(columns, sizes, strict=True)):
        if size not in _FLAG_SIZES or column.min(initial=size) < size - 2:
            continue
        is_set = column == size - 1
        if (
            not flags
            or len(flags) == _FLAGS_PER_CHOICE[-1]
            or np.logical_and(codes, is_set).any()
        ):
            if len(flags) in _FLAGS_PER_CHOICE:
                yield flags, codes
            flags, codes = [], np.zeros(len(column), np.uint8)
        flags.append(feature)
        codes += is_set.view(np.uint8) * len(flags)
    if len(flags) in _FLAGS_PER_CHOICE:
        yield flags, codes


class BundledBins:
    """Binned rows, with one column per feature and bin counts in ``sizes``. Bundle codes are cached across trees."""

    def __init__(self, bins: np.ndarray, sizes: np.ndarray):
        self._columns = list(bins.T)
        self._sizes = sizes.tolist()
        self._tops = sizes.cumsum() - 1
        # Merged features are indexed after the originals. Each feature maps to itself or to its merged feature.
        self._entered_as = np.arange(len(sizes))
        for flags, codes in list(choices(self._columns, self._sizes)):
            self._entered_as[flags] = len(self._columns)
            self._columns.append(codes)
            self._sizes.append(len(flags) + 1)
        self._starts = np.cumsum([0, *self._sizes]).tolist()
        self._codes: dict[tuple[int, ...], np.ndarray] = {}

    def fill_all(
        self,
        histogram: np.ndarray,
        trees: Sequence[LeafAssignments],
        values: np.ndarray,
    ) -> None:
        """Fill the histograms of several trees, as in ``fill``. ``values`` covers all rows and is shared by them."""
        for group in batched(trees, _TREES_PER_GROUP):
            if not self._filled_together(histogram, group, values):
                for rows, slots, features in group:
                    self.fill(
                        histogram, rows, slots, features, values.take(rows, mode="clip")
                    )

    def fill(
        self,
        histogram: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        features: Sequence[int],
        values: np.ndarray,
    ) -> None:
        """Accumulate one tree's ``rows`` into their leaf histograms, which occupy contiguous ``slots``.

        The real part of each row's value is its gradient and the imaginary part is its Hessian.
        """
        start = int(slots.min())
        end = int(slots.max()) + 1
        sums = self._sums(rows, slots - start, end - start, features, values)
        histogram[0, start:end], histogram[1, start:end] = sums.real.T, sums.imag.T

    def _filled_together(
        self,
        histogram: np.ndarray,
        trees: Sequence[LeafAssignments],
        values: np.ndarray,
    ) -> bool:
        """Accumulate each row once for all trees, or return False if the overlap doesn't justify the combinations."""
        if sum(len(tree.rows) for tree in trees) <= len(values):
            return False
        starts = [int(tree.slots.min()) for tree in trees]
        # Combinations are mixed-radix numbers with one digit per tree: 0 for excluded rows, otherwise the 1-based slot.
        radices = [
            int(tree.slots.max()) - start + 2
            for tree, start in zip(trees, starts, strict=True)
        ]
        if prod(radices) > _MAX_COMBINATIONS:
            return False
        combinations = np.zeros(len(values), np.uint16)
        for tree, start, radix in zip(trees, starts, radices, strict=True):
            digits = np.zeros(len(values), np.uint16)
            digits[tree.rows] = tree.slots - (start - 1)
            combinations = combinations * radix + digits
        is_observed = np.bincount(combinations) > 0
        observed = np.flatnonzero(is_observed)
        features = sorted({feature for tree in trees for feature in tree.features})
        tree_costs = (
            self._work(len(tree.rows), radix - 1, tree.features)
            for tree, radix in zip(trees, radices, strict=True)
        )
        if self._work(len(values), len(observed), features) >= sum(tree_costs):
            return False

        sums = self._sums(
            None,
            (is_observed.cumsum() - 1).take(combinations, mode="clip"),
            len(observed),
            features,
            values,
        )
        sums = np.array([sums.real, sums.imag]).transpose(0, 2, 1)
        sizes = self._sizes[: len(self._tops)]
        for tree, start, radix, digits in zip(
            trees, starts, radices, np.unravel_index(observed, radices), strict=True
        ):
            feature_mask = np.zeros(len(sizes), bool)
            feature_mask[list(tree.features)] = True
            leaf_indicators = (np.arange(1, radix)[:, None] == digits).astype(float)
            histogram[:, start : start + radix - 1] = (
                leaf_indicators @ sums * feature_mask.repeat(sizes)
            )
        return True

    def _bundles(
        self, rows: int, num_slots: int, features: Sequence[int]
    ) -> list[tuple[int, ...]]:
        """Choose feature bundles for the given row and slot counts."""
        max_cells = min(
            1 << (rows // (num_slots * _MIN_ROWS_PER_CELL)).bit_length() >> 1,
            _MAX_BUNDLE_CELLS,
        )
        return bundles(
            self._sizes,
            list(dict.fromkeys(self._entered_as.take(features).tolist())),
            max_cells,
        )

    def _work(self, rows: int, num_slots: int, features: Sequence[int]) -> int:
        """Estimate the cost of filling the histograms as the number of row updates plus cells."""
        sizes = (
            prod(self._sizes[feature] for feature in bundle)
            for bundle in self._bundles(rows, num_slots, features)
        )
        return sum(rows + size * num_slots for size in sizes)

    def _sums(
        self,
        rows: np.ndarray | None,
        slots: np.ndarray,
        num_slots: int,
        features: Sequence[int],
        values: np.ndarray,
    ) -> np.ndarray:
        """Sum ``values`` by feature bin and slot over the given ``rows``, or over all rows if None."""
        sums = np.zeros((sum(self._sizes), num_slots), complex)
        indices = np.empty(len(slots), np.intp)
        # A narrow dtype speeds up vectorised multiplication and addition.
        dtype = np.min_scalar_type(num_slots * max(_MAX_BUNDLE_CELLS, *self._sizes))
        slots, feature_bundles = slots.astype(dtype), self._bundles(
            len(slots), num_slots, features
        )
        for bundle in feature_bundles:
            codes = (
                self._code(bundle)
                if rows is None
                else self._code(bundle).take(rows, mode="clip")
            )
            codes = np.multiply(codes, num_slots, dtype=dtype)
            codes += slots
            indices[:] = codes
            joint = np.zeros(
                prod(self._sizes[feature] for feature in bundle) * num_slots, complex
            )
            np.add.at(joint, indices, values)
            for feature in bundle:
                start = self._starts[feature]
                size = self._sizes[feature]
                joint = joint.reshape(size, -1, num_slots)
                sums[start : start + size], joint = _sum_middle_axis(joint), joint.sum(
                    axis=0
                )
        for merged in (
            feature
            for bundle in feature_bundles
            for feature in bundle
            if feature >= len(self._tops)
        ):
            flags = np.flatnonzero(self._entered_as == merged)
            merged_sums = sums[slice(*self._starts[merged : merged + 2])]
            is_selected = np.isin(flags, features)
            set_bins = self._tops[flags[is_selected]]
            set_sums = merged_sums[1:][is_selected]
            sums[set_bins], sums[set_bins - 1] = (
                set_sums,
                merged_sums.sum(axis=0) - set_sums,
            )
        return sums[: self._starts[len(self._tops)]]

    def _code(self, bundle: tuple[int, ...]) -> np.ndarray:
        """Return each row's joint bin code for the bundle, with the first feature as the most significant digit."""
        if len(bundle) == 1:
            return self._columns[bundle[0]]
        if bundle not in self._codes:
            code = self._codes[bundle] = self._columns[bundle[0]].astype(np.uint16)
            for feature in bundle[1:]:
                code *= self._sizes[feature]
                code += self._columns[feature]
        return self._codes[bundle]


def _sum_middle_axis(joint: np.ndarray) -> np.ndarray:
    """Sum over the middle axis, using a matrix product to avoid NumPy's slow loops over a short last axis."""
    return (
        joint[:, 0]
        if joint.shape[1] == 1
        else (np.ones(joint.shape[1]) @ joint.view(float)).view(complex)
    )
