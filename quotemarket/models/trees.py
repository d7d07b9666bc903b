"""Regression trees as flat arrays, and the part of a model that scores rows inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The threshold of a leaf. No bin is above it.
LEAF = 255

_NODE_FIELDS = ("feature", "threshold", "left", "value", "cover", "gain")
# The arrays for so many lookups stay in a core's cache.
_VALUES_PER_CHUNK = 2**13
# Comparing a whole column of bytes beats a lookup per row while a tree's level has so many rows per node. It is done
# for a number of top levels in this range, whose ends fit a byte.
_ROWS_PER_COMPARISON = 128
_COMPARED_LEVELS = range(4, 8)


@dataclass(frozen=True, eq=False)
class Forest:
    """Trees over binned features, an entry per node. A row goes to ``left``, or above ``threshold`` to the next node.

    A leaf is its own ``left`` and has a ``value``. ``cover`` is the curvature of the rows that reached a node in
    training, and ``gain`` the loss that its split saved. Except while they grow, trees lie one after the other.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def unsplit(cls, count: int) -> Self:
        """Trees that are one leaf of value 0 each."""
        nodes = np.arange(count)
        return cls(
            nodes,
            np.zeros(count, int),
            np.full(count, LEAF, np.uint8),
            nodes.copy(),
            *np.zeros((3, count)),
        )

    @classmethod
    def joined(cls, forests: Sequence[Self]) -> Self:
        forests = [cls.unsplit(0), *forests]
        shifts = np.cumsum([0, *(len(forest.left) for forest in forests)])
        fields = {
            name: [getattr(forest, name) for forest in forests]
            for name in ("roots", *_NODE_FIELDS)
        }
        for name in ("roots", "left"):
            fields[name] = [
                nodes + shift
                for nodes, shift in zip(fields[name], shifts, strict=False)
            ]
        return cls(**{name: np.concatenate(parts) for name, parts in fields.items()})

    @classmethod
    def from_table(cls, nodes: pa.Table) -> Self:
        fields = {
            name: values.to_numpy()
            for name, values in zip(nodes.column_names, nodes.sort_by("node").columns)
        }
        fields["threshold"] = fields["threshold"].astype(np.uint8)
        return cls(
            np.unique(fields["tree"], return_index=True)[1],
            *(fields[name] for name in _NODE_FIELDS),
        )

    def to_table(self) -> pa.Table:
        """A row per ``node`` with its ``tree`` and fields."""
        nodes = np.arange(len(self.left))
        fields = {name: getattr(self, name) for name in _NODE_FIELDS}
        fields["threshold"] = self.threshold.astype(np.int32)
        return pa.table(
            {
                "tree": self.roots.searchsorted(nodes, "right") - 1,
                "node": nodes,
                **fields,
            }
        )

    def __len__(self) -> int:
        return len(self.roots)

    def first(self, count: int) -> Self:
        end = self.roots[count] if count < len(self) else len(self.left)
        return type(self)(
            self.roots[:count], *(getattr(self, name)[:end] for name in _NODE_FIELDS)
        )

    def reordered(self, nodes: np.ndarray) -> Self:
        """The same trees with their nodes in another order, which has to keep siblings side by side."""
        places = np.argsort(nodes)
        fields = {name: getattr(self, name)[nodes] for name in _NODE_FIELDS}
        return type(self)(
            places[self.roots], **fields | {"left": places[fields["left"]]}
        )

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Tree by tree, the leaf of each row of ``bins``."""
        return (nodes.take(places) for nodes, places in self.routes(bins))

    def routes(self, bins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tree by tree, some nodes and the place of each row's leaf among them. Column-major ``bins`` aren't copied.

        Places are bytes among a tree's few leaves, or else wide numbers among all nodes.
        """
        columns = np.ascontiguousarray(bins.T)
        nodes = np.arange(len(self.left))
        levels = min(
            (len(bins) // _ROWS_PER_COMPARISON).bit_length() - 2, _COMPARED_LEVELS[-1]
        )
        if levels not in _COMPARED_LEVELS:
            together = _VALUES_PER_CHUNK // (len(bins) + 1) + 1
            for start in range(0, len(self), together):
                roots = self.roots[start : start + together]
                leaves = self._looked_up(columns, roots, roots[:, None])
                yield from (
                    (nodes, own)
                    for own in np.broadcast_to(leaves, (len(roots), len(bins)))
                )
            return
        for root in self.roots.tolist():
            places = self._compared(columns, root, levels, ends := [])
            if len(ends) == 1:
                places = np.zeros(len(bins), np.uint8)
            if (self.threshold.take(ends := np.array(ends)) == LEAF).all():
                yield ends, places
            else:
                yield nodes, self._looked_up(columns, ends, ends.take(places))

    def _compared(
        self, columns: np.ndarray, node: int, levels: int, ends: list[int]
    ) -> np.ndarray | int:
        """Add to ``ends`` the nodes in which rows are so many levels below ``node``. Gives each row's place there."""
        if not levels or (threshold := self.threshold.item(node)) == LEAF:
            ends.append(node)
            return len(ends) - 1
        left = self.left.item(node)
        low = self._compared(columns, left, levels - 1, ends)
        high = self._compared(columns, left + 1, levels - 1, ends)
        places = (columns[self.feature.item(node)] > threshold).view(np.uint8)
        if not (isinstance(low, int) and isinstance(high, int)):
            places *= high - low
        places += low
        return places

    def _looked_up(
        self, columns: np.ndarray, level: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """The leaves of rows that have come as far as ``nodes``, all of which are among ``level``."""
        flat = columns.ravel()
        rows = np.arange(columns.shape[1])
        while len(level := self.left[level[self.threshold[level] < LEAF]]):
            above = flat.take(
                rows + self.feature.take(nodes) * len(rows)
            ) > self.threshold.take(nodes)
            nodes = self.left.take(nodes) + above
            level = np.concatenate([level, level + 1])
        return nodes

    def values(self, nodes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Each row's value under the tree of one of the ``routes``."""
        return (
            self.value.take(nodes) if places.dtype == np.uint8 else self.value
        ).take(places, mode="clip")

    def added_to(self, scores: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """The scores plus all trees. These are added in order, so a row's result doesn't depend on its batch."""
        scores = scores.copy()
        for route in self.routes(bins):
            scores += self.values(*route)
        return scores


@dataclass(frozen=True, eq=False)
class Scorer:
    """A model over *cells*, the levels of all features numbered through. Each has a factor and a bin for the trees."""

    intercept: float
    factors: np.ndarray
    bins: np.ndarray
    trees: Forest

    def rating(self, cells: np.ndarray) -> np.ndarray:
        return self.intercept + np.concatenate(
            [self.factors.take(part).sum(axis=1) for part in _split_into_chunks(cells)]
        )

    def binned(self, cells: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [self.bins.take(part) for part in _split_into_chunks(cells)]
        )

    def score(self, cells: np.ndarray) -> np.ndarray:
        return self.trees.added_to(self.rating(cells), self.binned(cells))


def _split_into_chunks(cells: np.ndarray) -> list[np.ndarray]:
    return np.array_split(cells, cells.size // _VALUES_PER_CHUNK + 1)


def to_matrix(arrays: pa.ListArray, width: int) -> np.ndarray:
    """A column of equally long arrays, with NaN for their nulls."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)
