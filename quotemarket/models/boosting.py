"""Train many ensembles at once with Newton boosting, using few passes over the data.

Every split is chosen from histograms over all rows, without the usual cost of one Spark job per tree level and model:

- All models in a hyperparameter search or cross-validation share the same passes.
- Trees in a *batch* share gradients. A batch is sized so that its trees add up to a fixed fraction of a Newton step.
- Batches are pipelined. Each pass starts a new one from the scores of the unfinished batches before it. Its leaf values
  are refitted on every pass and finalized only after all earlier batches, so they are based on exact gradients.

Each row's running score is checkpointed periodically. A pass only replays the trees added since, so an ensemble can
keep training for as long as its validation metric improves, and losing an executor costs only one task.
"""

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial
from math import isfinite, sqrt
from typing import NamedTuple

import numpy as np

from quotemarket.models.blocks import RowBlocks
from quotemarket.models.losses import precision_recall_area
from quotemarket.models.passes import (
    TreeBatchState,
    Order,
    EnsembleInit,
    summands,
    with_scores,
)
from quotemarket.models.splits import SplitRule, TreeBatch
from quotemarket.models.trees import Forest
from quotemarket.sources.workspace import TemporaryCheckpoints

MAX_TREES_PER_BATCH = 32
MAX_NODES_PER_BATCH = 4096
# Histogram memory budget per task. Ensembles that don't fit are deferred to the next pass.
PASS_BYTES = 32 * 2**20
# Checkpoint scores once a task has spent as long replaying trees as a checkpoint would take. That cost is estimated as
# STORE_TREES tree evaluations per score, plus Spark job overhead equivalent to STORE_SCORES evaluations per task.
STORE_TREES = 40
STORE_SCORES = 24_000_000


class IterationMetrics(NamedTuple):
    """Training (``taught``), validation (``watched``) and test (``tested``) metrics at a given number of trees.

    The loss is either log loss or mean absolute error in currency units.
    """

    trees: int
    taught_loss: float | None
    taught_rmse: float | None
    watched_loss: float | None
    watched_rmse: float | None
    tested_loss: float | None
    tested_rmse: float | None
    precision_recall_area: float | None


# Validation metrics for early stopping; lower is better. Only "loss" can select a model with zero trees.
STOPPING_CRITERIA: dict[str, Callable[[IterationMetrics], float]] = {
    "loss": lambda metrics: metrics.watched_loss,
    "rmse": lambda metrics: metrics.watched_rmse if metrics.trees else np.inf,
    "precision_recall_area": lambda metrics: (
        -metrics.precision_recall_area if metrics.trees else np.inf
    ),
}


class Ensemble:
    """Training state of one model. ``history`` starts at zero trees, and ``best`` is the earliest best iteration."""

    def __init__(
        self, ensemble_id: int, start: EnsembleInit, rule: SplitRule, criterion: str
    ):
        self.number = ensemble_id
        self.history = []
        self.best = 0
        self.rows = 0
        self.done = False
        self._start = start
        self._rule = rule
        self._params = rule.params
        self._criterion = criterion
        self._finished: list[Forest] = []
        self._growing: deque[TreeBatch] = deque()
        self._stored = self._measured = self._started = 0
        self._reused = False
        self._unit = 1.0
        self._width = 1

    def best_trees(self) -> Forest:
        return Forest.joined(self._finished).first(self.best)

    def unstored_trees(self) -> int:
        return sum(map(len, self._finished[self._stored : self._measured]))

    def note_stored(self) -> None:
        self._stored = self._measured

    def histogram_bytes(self) -> int:
        return (
            8
            * int(self._rule.sizes.sum())
            * sum(len(batch.open) for batch in self._growing)
        )

    def order(self) -> Order:
        return Order(
            self.number,
            self._start,
            self._reused,
            Forest.joined(self._finished[self._stored : self._measured]),
            Forest.joined(self._finished[self._measured :]) if self.history else None,
            self._criterion == "precision_recall_area",
            [
                TreeBatchState(batch.forest, batch.open, batch.features, batch.seeds)
                for batch in self._growing
            ],
            self._rule.sizes,
            self._params.loss,
            self._unit,
            self._params.subsample,
        )

    def absorb(self, sums: Sequence[np.ndarray] | None) -> None:
        """Update the ensemble from the aggregates for its last ``order``. ``sums`` is None if there are no rows."""
        if sums is None or not sums[0][:2].any():
            self.done = True
            return
        counts, (residual_sum,), errors, score_histograms, *levels = sums
        if not counts[:2].all():
            self._reused = True
            return
        if not self.history:
            self.rows = int(counts[0] if self._reused else counts[:2].sum())
            max_leaves = (
                counts[0]
                * self._params.subsample
                / max(self._params.min_leaf_weight, 1)
            )
            max_nodes = 2 * min(2**self._params.max_depth, max_leaves + 1)
            self._resize(self._params.learning_rate, max_nodes, MAX_TREES_PER_BATCH)
        self._record(counts, errors, score_histograms)
        if not self.done:
            self._advance(levels)
            if (
                self._start.scale != "chance"
                and isfinite(residual_sum)
                and residual_sum > 0
            ):
                self._unit = residual_sum / counts[0]

    def _record(
        self, counts: np.ndarray, errors: np.ndarray, score_histograms: np.ndarray
    ) -> None:
        self._measured, metric_fn = (
            len(self._finished),
            STOPPING_CRITERIA[self._criterion],
        )
        for index, error_sums in enumerate(errors.tolist()):
            num_trees, metrics = len(self.history), []
            for (loss, squared_error), count in zip(
                error_sums, counts.tolist(), strict=True
            ):
                metrics += (
                    (loss / count, sqrt(squared_error / count))
                    if count
                    else (None, None)
                )
            self.history.append(
                IterationMetrics(
                    num_trees,
                    *metrics,
                    (
                        precision_recall_area(score_histograms[index])
                        if len(score_histograms)
                        else None
                    ),
                )
            )
            if metric_fn(self.history[num_trees]) < metric_fn(self.history[self.best]):
                self.best = num_trees
            if num_trees in (self._params.trees, self.best + self._params.patience):
                self.done = True
                return

    def _advance(self, levels: Sequence[np.ndarray]) -> None:
        for batch, sums, histogram in zip(
            self._growing, levels[::2], levels[1::2], strict=True
        ):
            batch.advance(sums, histogram, self._unit)
        if self._growing and not len(self._growing[0].open):
            batch = self._growing.popleft()
            self._finished.append(batch.finished())
            self._resize(
                batch.strides.mean(),
                len(batch.forest.left) / len(batch.forest),
                2 * self._width,
            )
        if batch_size := min(self._width, self._params.trees - self._started):
            self._growing.append(TreeBatch(self._rule, self._started, batch_size))
            self._started += batch_size

    def _resize(self, stride: float, nodes: float, max_trees: int) -> None:
        """Set the size of subsequent batches from the per-tree step size (``stride``) and node count."""
        trees_per_step = self._params.stride / max(stride, 1e-9) + 1e-6
        self._width = max(
            int(
                min(
                    trees_per_step,
                    MAX_NODES_PER_BATCH / nodes,
                    MAX_TREES_PER_BATCH,
                    max_trees,
                )
            ),
            1,
        )


def grow(
    blocks: RowBlocks,
    ensembles: Sequence[Ensemble],
    when_done: Callable[[Ensemble], None],
) -> None:
    """Train ensembles in shared passes until each stops early or hits its tree limit. Old checkpoints are deleted."""
    pending, replayed_trees = deque(ensembles), 0
    with TemporaryCheckpoints() as checkpoints:
        while pending:
            scheduled, pass_bytes = [], 0
            while pending and (
                not scheduled or pass_bytes + pending[0].histogram_bytes() <= PASS_BYTES
            ):
                pass_bytes += pending[0].histogram_bytes()
                scheduled.append(pending.popleft())
            sums = blocks.summed(
                partial(summands, [ensemble.order() for ensemble in scheduled]),
                pass_bytes,
            )
            for ensemble in scheduled:
                replayed_trees += ensemble.unstored_trees()
                ensemble.absorb(sums.get(ensemble.number))
                (when_done if ensemble.done else pending.append)(ensemble)

            if (
                pending
                and (replayed_trees - STORE_TREES * len(pending))
                * blocks.rows
                / blocks.tasks
                > STORE_SCORES
            ):
                pass_requests = [ensemble.order() for ensemble in pending]
                blocks, replayed_trees = (
                    blocks.changed(
                        partial(with_scores, pass_requests), checkpoints.supersede
                    ),
                    0,
                )
                for ensemble in pending:
                    ensemble.note_stored()
