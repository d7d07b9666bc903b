"""Fit rating tables by ridge regression, with one factor per feature level.

Least squares needs only the co-occurrence counts of the levels and the label sum of each level. These sufficient
statistics are collected for every fold in one pass. Each fit sums them over its training folds and can reuse them for
any number of penalties.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np

from quotemarket.models.blocks import Block, RowBlocks
from quotemarket.models.coding import FeatureEncoder
from quotemarket.models.passes import SEEN

# The one-hot columns of each feature sum to a constant, so the system is singular without a penalty.
MIN_PENALTY = 1e-6


@dataclass(frozen=True, eq=False)
class Moments:
    """Sufficient statistics for least squares on one-hot encoded features.

    ``rows`` is the row count, ``mean`` the label mean, ``pairs`` the Gram matrix of level co-occurrence counts, and
    ``sums`` the label sum per level.
    """

    rows: int
    mean: float
    pairs: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return self.pairs.diagonal()

    def log_odds(self) -> float:
        """Return the log-odds of a boolean label. A class that never occurs gets a pseudocount of 0.5."""
        return log(
            max(self.rows * self.mean, 0.5) / max(self.rows * (1 - self.mean), 0.5)
        )

    def least_squares(self, penalty: float) -> tuple[float, np.ndarray]:
        """Solve the ridge regression and return the unpenalised intercept and the factor of each level."""
        frequencies = self.counts / max(self.rows, 1)
        centered_sums = self.sums - self.counts * self.mean
        gram = self.pairs - np.outer(self.counts, frequencies)
        gram[np.diag_indices_from(gram)] += max(penalty, MIN_PENALTY)
        factors = (
            np.linalg.solve(gram, centered_sums)
            if centered_sums.any()
            else centered_sums
        )
        return float(self.mean - frequencies @ factors), factors


class FoldMoments:
    """Moments for every role column of the blocks, computed in one pass. ``labels`` gives each column's label index.

    Rows are grouped by the set of columns that train on them, for example by fold, so each row is aggregated once per
    label rather than once per fit.
    """

    def __init__(self, blocks: RowBlocks, coder: FeatureEncoder, labels: Sequence[int]):
        self._starts = coder.starts
        columns = {
            label: [i for i, column_label in enumerate(labels) if column_label == label]
            for label in set(labels)
        }
        result_size = 4 * len(labels) * int(self._starts[-1]) ** 2
        self._parts = blocks.summed(
            partial(_part_moments, self._starts, columns), result_size
        )

    def of(self, column: int) -> Moments:
        num_levels = self._starts[-1]
        groups = [stats for columns, stats in self._parts.items() if column in columns]
        if not groups:
            return Moments(
                0, 0.0, np.zeros((num_levels, num_levels)), np.zeros(num_levels)
            )
        (row_count, label_sum), level_sums, *gram_blocks = map(
            sum, zip(*groups, strict=True)
        )
        gram = np.zeros((num_levels, num_levels))
        for start, end, gram_block in zip(
            self._starts, self._starts[1:], gram_blocks, strict=False
        ):
            gram[start:end, start:], gram[start:, start:end] = gram_block, gram_block.T
        return Moments(int(row_count), float(label_sum / row_count), gram, level_sums)


def _part_moments(
    starts: np.ndarray, columns: Mapping[int, list[int]], block: Block
) -> Iterator[tuple[tuple, list]]:
    """Yield each group's row count and label sum, its label sums per level, and its upper-triangular Gram blocks."""
    levels = np.array(block["levels"], np.uint16).reshape(
        len(starts) - 1, len(block["draws"])
    )
    for label, label_columns in columns.items():
        train_mask = block["roles"][label_columns] & SEEN > 0
        remaining = train_mask.any(axis=0)
        while remaining.any():
            pattern = train_mask[:, remaining.argmax()]
            in_group = (train_mask == pattern[:, None]).all(axis=0)
            level_ids = levels.compress(in_group, axis=1) + starts[:-1, None]
            labels = block["labels"][label][in_group]
            level_sums = np.bincount(
                level_ids.ravel(), np.tile(labels, len(level_ids)), starts[-1]
            )
            stats = [np.array([len(labels), labels.sum()]), level_sums]
            for feature, (start, end) in enumerate(
                zip(starts, starts[1:], strict=False)
            ):
                width = starts[-1] - start
                pair_ids = level_ids[feature:] + (
                    (level_ids[feature] - start) * width - start
                )
                stats.append(
                    np.bincount(
                        pair_ids.ravel(), minlength=(end - start) * width
                    ).reshape(-1, width)
                )
            yield tuple(np.compress(pattern, label_columns).tolist()), stats
            remaining &= ~in_group


def isotonic_regression(
    values: Sequence[float], direction: int, weights: Sequence[float] | None = None
) -> list[float]:
    """Return the weighted least-squares fit that is non-decreasing (``direction`` 1) or non-increasing (-1)."""
    weights = np.ones(len(values)) if weights is None else np.asarray(weights)

    def mean(pool: list[int]) -> float:
        return float(np.average(np.take(values, pool), weights=weights[pool]))

    pools: list[list[int]] = []
    for index in range(len(values)):
        pools.append([index])
        while len(pools) > 1 and direction * mean(pools[-2]) > direction * mean(
            pools[-1]
        ):
            pools[-2:] = [pools[-2] + pools[-1]]
    return [mean(pool) for pool in pools for _ in pool]
