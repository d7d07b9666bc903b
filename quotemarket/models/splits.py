"""Find tree splits and leaf values from gradient and Hessian sums over all rows.

Uses the second-order objective of Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System". Sums are arrays with
two rows: gradients and Hessians. After a split on a feature with a monotonic constraint, the values in each subtree are
bounded by the midpoint of the two child values. This enforces the constraint while still allowing feature interactions.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from quotemarket.models.config import TreeParams
from quotemarket.models.trees import LEAF, Forest

_EPSILON = 1e-9
# Cap the Newton step, which is otherwise unbounded where the log loss is flat.
_MAX_LOG_ODDS_STEP = 8.0


class Splits(NamedTuple):
    """Splits for a set of nodes. ``sums`` and ``bounds`` describe their children, interleaved left and right."""

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    sums: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True, eq=False)
class SplitRule:
    """Tree hyperparameters, plus each feature's bin count and monotonic constraint (1, -1, or 0 if unconstrained)."""

    params: TreeParams
    sizes: np.ndarray
    directions: np.ndarray

    def steps(
        self, sums: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's optimal value, clipped to its bounds, and the resulting loss reduction."""
        gradients = sums[0]
        hessians = sums[1] + (self.params.l2 or _EPSILON)
        l1 = self.params.l1
        steps = np.minimum(
            np.maximum((gradients.clip(-l1, l1) - gradients) / hessians, bounds[0]),
            bounds[1],
        )
        return steps, -steps * (gradients + hessians * steps / 2) - l1 * np.abs(steps)

    def best(self, histogram: np.ndarray, bounds: np.ndarray) -> Splits:
        """Find each node's best valid split, if any exceeds ``min_gain``, in a (node, feature, bin) histogram."""
        nonempty_bins = np.flatnonzero(histogram[1] > 0)
        feature_offsets = self.sizes.cumsum() - self.sizes
        # A segment holds the non-empty bins of one (node, feature) pair. Each is a candidate last bin of the left child.
        offsets = (
            np.arange(bounds.shape[1])[:, None] * self.sizes.sum() + feature_offsets
        ).ravel()
        edges = np.append(nonempty_bins.searchsorted(offsets), len(nonempty_bins))
        segments = np.arange(len(offsets)).repeat(np.diff(edges))
        cumsums = np.cumulative_sum(
            histogram.take(nonempty_bins, axis=1),
            axis=1,
            dtype=float,
            include_initial=True,
        )
        start_sums = cumsums[:, edges[:-1]]
        totals = np.diff(cumsums[:, edges])

        left_weights = cumsums[1, 1:] - start_sums[1][segments]
        min_weight = max(self.params.min_leaf_weight, _EPSILON)
        candidates = np.flatnonzero(
            (left_weights >= min_weight)
            & (totals[1][segments] - left_weights >= min_weight)
        )
        segments = segments[candidates]
        segment_bounds = bounds.repeat(len(self.sizes), axis=1)
        left = cumsums.take(candidates + 1, axis=1) - start_sums.take(segments, axis=1)
        right = totals.take(segments, axis=1) - left
        limits = (
            segment_bounds.take(segments, axis=1)
            if self.directions.any()
            else bounds[:, :1]
        )
        (left_steps, left_gains), (right_steps, right_gains) = self.steps(
            left, limits
        ), self.steps(right, limits)
        gains = (
            left_gains + right_gains - self.steps(totals, segment_bounds)[1][segments]
        )

        directions = np.tile(self.directions, bounds.shape[1])[segments]
        valid = np.flatnonzero(
            (gains > self.params.min_gain + _EPSILON)
            & (directions * (right_steps - left_steps) >= 0)
        )
        best = valid[_argmax_by_group(segments[valid] // len(self.sizes), gains[valid])]

        nodes, features = np.divmod(segments[best], len(self.sizes))
        midpoints = (left_steps[best] + right_steps[best]) / 2
        child_bounds = bounds[:, nodes, None].repeat(2, axis=2)
        for direction, lower_child in ((1, 0), (-1, 1)):
            mask = directions[best] == direction
            child_bounds[1, mask, lower_child] = child_bounds[
                0, mask, 1 - lower_child
            ] = midpoints[mask]
        sums = np.stack([left[:, best], right[:, best]], axis=2)
        thresholds = nonempty_bins[candidates[best]] - offsets[segments[best]]
        return Splits(
            nodes,
            features,
            thresholds,
            gains[best],
            sums.reshape(2, -1),
            child_bounds.reshape(2, -1),
        )


def _argmax_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each group. ``groups`` must be sorted in ascending order."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    indices = np.flatnonzero(
        values
        == np.maximum.reduceat(values, starts).repeat(
            np.diff(starts, append=len(groups))
        )
    )
    return indices[np.diff(groups[indices], prepend=-1) > 0]


class TreeBatch:
    """Consecutive trees grown on the same gradients, one level per pass, each with its own row and feature subsample.

    ``open`` holds the leaves that can still be split. ``strides`` holds each tree's effective step size: the largest
    fraction of a full Newton step taken by any of its leaves.
    """

    def __init__(self, rule: SplitRule, first: int, num_trees: int):
        params = rule.params
        rng = np.random.default_rng(first)
        features_per_tree = max(round(params.feature_share * len(rule.sizes)), 1)
        self.features = np.sort(
            rng.random((num_trees, len(rule.sizes))).argsort()[:, :features_per_tree]
        )
        self.seeds = rng.integers(2**32, size=num_trees, dtype=np.uint32) | 1
        self.forest = Forest.unsplit(num_trees)
        self.open = np.arange(num_trees)
        self.strides = np.zeros(num_trees)
        self._rule = rule
        self._trees = np.arange(num_trees)
        self._depth = 0
        max_step = _MAX_LOG_ODDS_STEP if params.loss == "logistic" else np.inf
        self._bounds = np.repeat([[-max_step], [max_step]], num_trees, axis=1)

    def advance(self, sums: np.ndarray, histogram: np.ndarray, scale: float) -> None:
        """Split the open leaves using their ``histogram``, then recompute all leaf values from their ``sums``."""
        params = self._rule.params
        if len(self.open):
            splits = self._rule.best(histogram, self._bounds[:, self.open] / scale)
            self._split(splits, scale)
            sums = np.hstack([sums, splits.sums])
        steps = (
            params.learning_rate
            * self._rule.steps(sums, self._bounds / scale)[0]
            * (self.forest.threshold == LEAF)
        )
        step_sizes = np.minimum(
            np.abs(steps) * sums[1] / np.maximum(np.abs(sums[0]), _EPSILON),
            params.learning_rate,
        )
        self.strides = np.zeros(len(self.forest))
        np.maximum.at(self.strides, self._trees, step_sizes)
        # The batch size is based on earlier trees. Rescale so the batch can't overshoot if these take larger steps.
        self.forest = replace(
            self.forest,
            value=steps * (scale / max(self.strides.sum(), 1)),
            cover=sums[1] + _EPSILON,
        )

    def _split(self, splits: Splits, scale: float) -> None:
        parents = self.open[splits.node]
        children = len(self._trees) + np.arange(2 * len(splits.node))
        forest = replace(
            Forest.joined([self.forest, Forest.unsplit(len(children))]),
            roots=self.forest.roots,
        )
        forest.feature[parents], forest.threshold[parents] = (
            splits.feature,
            splits.threshold,
        )
        forest.left[parents] = children[::2]
        forest.gain[parents] = splits.gain * (
            scale**2 if self._rule.params.loss == "squared" else scale
        )
        self.forest, self._trees = forest, np.append(
            self._trees, self._trees[parents].repeat(2)
        )
        self._bounds = np.hstack(
            [self._bounds, self._bounds[:, parents].repeat(2, axis=1)]
        )
        self._bounds[:, children] = (splits.bounds * scale).clip(
            *self._bounds[:, children]
        )
        self._depth += 1
        self.open = (
            children if self._depth < self._rule.params.max_depth else children[:0]
        )

    def finished(self) -> Forest:
        forest = self.forest.reordered(np.argsort(self._trees, kind="stable"))
        parents = np.flatnonzero(forest.threshold < LEAF)
        for _ in range(self._depth):
            forest.cover[parents] = (
                forest.cover[forest.left[parents]]
                + forest.cover[forest.left[parents] + 1]
            )
        return forest
