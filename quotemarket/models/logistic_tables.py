"""Fit logistic rating tables for all folds and penalties in shared passes.

The log loss has no sufficient statistics, so fitting takes several passes. Each pass aggregates one loss and gradient
per table. The optimiser is L-BFGS (Nocedal, "Updating Quasi-Newton Matrices with Limited Storage"), initialised with
the exact Hessian of the intercept-only model, which is already available from the fold's moments. Correlated features,
such as make and model, therefore need no extra passes.
"""

import logging
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np

from quotemarket.models import losses
from quotemarket.models.blocks import Block, RowBlocks
from quotemarket.models.passes import SEEN
from quotemarket.models.rating import MIN_PENALTY, Moments

logger = logging.getLogger(__name__)

# A table has converged when its next step's expected gain is below this fraction of the intercept-only model's loss.
TOLERANCE = 1e-6
MAX_PASSES = 200
# Memory budget for the Hessians of a batch of tables that share passes.
MAX_HESSIAN_BYTES = 256 * 2**20

_STEP_HISTORY_SIZE = 20
# Armijo condition: backtrack unless a step achieves this fraction of the decrease predicted by the gradient.
_SUFFICIENT_GAIN = 1e-4
# Relative diagonal jitter that keeps the Hessian positive definite despite rounding errors.
_MARGIN = 1e-10
# OpenBLAS inverts matrices up to this size in a single thread.
_SMALL_MATRIX_SIZE = 64


class CandidateSolution(NamedTuple):
    """A table's label and role column indices within a block, and the intercept and factors to evaluate."""

    label: int
    roles: int
    values: np.ndarray


class LogisticTable:
    """L-BFGS state for one rating table. ``values`` holds the best intercept and factors so far.

    ``penalty`` is measured in typical rows, each contributing the label's variance to the Hessian. The intercept is not
    penalised. A label with zero variance keeps the intercept-only model.
    """

    def __init__(self, label: int, roles: int, moments: Moments, penalty: float):
        num_cells = len(moments.sums)
        variance = moments.mean * (1 - moments.mean)
        self.values = np.append(moments.log_odds(), np.zeros(num_cells))
        self.done = not variance
        self.guess = CandidateSolution(label, roles, self.values)
        self._loss = np.inf
        self._gradient = np.zeros(num_cells + 1)
        self._least_gain = 0.0
        self._steps: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=_STEP_HISTORY_SIZE
        )
        self._ridge = variance * np.append(
            0, np.full(num_cells, max(penalty, MIN_PENALTY))
        )
        gram_matrix = np.block(
            [[moments.rows, moments.counts], [moments.counts[:, None], moments.pairs]]
        )
        self._inverse = (
            None
            if self.done
            else invert_hessian(variance * gram_matrix + np.diag(self._ridge))
        )

    def absorb(self, loss: float, gradient: np.ndarray) -> None:
        """Update the state with the total log loss and gradient at ``guess``, then propose the next candidate."""
        coefs = self.guess.values
        loss = loss + self._ridge @ coefs**2 / 2
        gradient = gradient + self._ridge * coefs
        step = coefs - self.values
        self._least_gain = self._least_gain or TOLERANCE * loss
        if loss <= self._loss + _SUFFICIENT_GAIN * self._gradient @ step:
            if step @ (grad_diff := gradient - self._gradient) > 0:
                self._steps.append((step, grad_diff))
            self.values, self._loss, self._gradient = coefs, loss, gradient
            step = self._newton_step()
        else:
            step = step / 3
        self.guess = self.guess._replace(values=self.values + step)
        self.done = -self._gradient @ step < self._least_gain

    def _newton_step(self) -> np.ndarray:
        neg_gradient, alphas = -self._gradient, []
        for step, grad_diff in reversed(self._steps):
            alphas.append(step @ neg_gradient / (step @ grad_diff))
            neg_gradient = neg_gradient - alphas[-1] * grad_diff
        direction = self._inverse @ neg_gradient
        if self._steps:
            step, grad_diff = self._steps[-1]
            direction *= step @ grad_diff / (grad_diff @ self._inverse @ grad_diff)
        for step, grad_diff in self._steps:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        return direction


def invert_hessian(hessian: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix using its Cholesky factor.

    Avoids calling ``np.linalg.inv`` directly: at some matrix sizes, the threaded LU in OpenBLAS 0.3.30 hangs if it is
    the first call after a fork, and PySpark forks to start its JVM.
    """
    inverse_factor = _invert_lower_triangular(
        np.linalg.cholesky(hessian + _MARGIN * np.diag(hessian.diagonal()))
    )
    return inverse_factor.T @ inverse_factor


def _invert_lower_triangular(lower: np.ndarray) -> np.ndarray:
    if len(lower) <= _SMALL_MATRIX_SIZE:
        return np.linalg.inv(lower)
    mid = len(lower) // 2
    top_inv = _invert_lower_triangular(lower[:mid, :mid])
    bottom_inv = _invert_lower_triangular(lower[mid:, mid:])
    return np.block(
        [
            [top_inv, lower[:mid, mid:]],
            [-bottom_inv @ lower[mid:, :mid] @ top_inv, bottom_inv],
        ]
    )


def fit_logistic_tables(
    blocks: RowBlocks, tables: Iterable[LogisticTable], num_cells: int
) -> list[tuple[float, np.ndarray]]:
    """Fit the tables and return the intercept and ``num_cells`` factors of each."""
    solutions = []
    for batch in batched(
        tables, max(MAX_HESSIAN_BYTES // (8 * (num_cells + 1) ** 2), 1)
    ):
        num_passes = 0
        while guesses := {
            table_idx: table.guess
            for table_idx, table in enumerate(batch)
            if not table.done
        }:
            if num_passes == MAX_PASSES:
                logger.warning(
                    "%d logistic tables still improved after %d passes",
                    len(guesses),
                    num_passes,
                )
                break
            sums = blocks.summed(
                partial(_compute_block_gradients, guesses),
                8 * (num_cells + 2) * len(guesses),
            )
            for table_idx, ((loss,), gradient) in sums.items():
                batch[table_idx].absorb(loss, gradient)
            num_passes += 1
        logger.info(
            "Fitted %d logistic tables of %d cells in %d passes",
            len(batch),
            num_cells,
            num_passes,
        )
        solutions += [(float(table.values[0]), table.values[1:]) for table in batch]
    return solutions


def _compute_block_gradients(
    guesses: Mapping[int, CandidateSolution], block: Block
) -> Iterator[tuple[int, list[np.ndarray]]]:
    columns = [levels.astype(np.intp) for levels in block["levels"]]
    for table_idx, (label_idx, roles_idx, coefs) in guesses.items():
        is_train = block["roles"][roles_idx] & SEEN > 0
        labels = block["labels"][label_idx]
        features = list(
            zip(columns, np.split(coefs[1:], block["starts"][1:-1]), strict=False)
        )
        scores = np.full(len(is_train), coefs[0])
        for levels, factors in features:
            scores += factors.take(levels)
        errors = np.where(is_train, losses.sigmoid(scores) - labels, 0)
        loss = np.logaddexp(0, scores[is_train]) - labels[is_train] * scores[is_train]
        factor_gradients = (
            np.bincount(levels, errors, len(factors)) for levels, factors in features
        )
        yield table_idx, [
            loss.sum(keepdims=True),
            np.concatenate([errors.sum(keepdims=True), *factor_gradients]),
        ]
