"""Executor-side boosting work on a block of rows: update scores, compute metrics and build histograms."""

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from quotemarket.models import losses
from quotemarket.models.blocks import Block
from quotemarket.models.histograms import BundledBins, LeafAssignments
from quotemarket.models.trees import Forest, Scorer

# Bit flags for a row's role in a fit: training, validation and test. Trees train on rows that are SEEN but not WATCHED.
SEEN, WATCHED, TESTED = 1, 2, 4


class EnsembleInit(NamedTuple):
    """An ensemble's initial state: its label, role and offset column indices within a block, and its base model."""

    label: int
    roles: int
    offset: int | None
    scale: str
    table: Scorer


class TreeBatchState(NamedTuple):
    """Executor-side state of a batch of trees grown on the same gradients."""

    forest: Forest
    open: np.ndarray
    features: np.ndarray
    seeds: np.ndarray


class Order(NamedTuple):
    """An ensemble's work request for one pass.

    ``replayed`` trees are not yet included in the cached scores. The ``unmeasured`` trees follow them and have not been
    evaluated; None requests the base model's losses instead. If ``reused``, the same rows are used for training and
    validation.
    """

    number: int
    start: EnsembleInit
    reused: bool
    replayed: Forest
    unmeasured: Forest | None
    ranked: bool
    growing: Sequence[TreeBatchState]
    sizes: np.ndarray
    loss: str
    unit: float
    subsample: float


def summands(
    orders: Sequence[Order], block: Block
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield partial aggregates per request: ``_measured`` arrays, then each growing batch's leaf sums and histogram."""
    for request in orders:
        rows, bins, scores = _score_block(request, block)
        labels = block["labels"][request.start.label][rows]
        roles = block["roles"][request.start.roles][rows]
        role_masks = np.array(
            [roles & (SEEN | WATCHED) == SEEN, roles & WATCHED > 0, roles & TESTED > 0]
        )
        if request.reused:
            role_masks[:2] = role_masks[0] | role_masks[1]
        scores, aggregates = _measured(request, bins, scores, labels, role_masks)

        hashes = block["draws"][rows]
        bundled_bins = BundledBins(bins, request.sizes)
        for batch in request.growing:
            gradients, hessians = losses.loss_derivatives(
                request.loss, scores, labels, request.unit
            )
            # Pack each row's gradient and Hessian into one complex number so they share a single cell lookup.
            grad_hess = np.empty(len(scores), complex)
            sums = np.zeros(len(batch.forest.left), complex)
            grad_hess.real, grad_hess.imag = gradients, (
                1 if hessians is None else hessians
            )
            histogram = np.zeros((2, len(batch.open), request.sizes.sum()), np.float32)
            slots = np.full(len(sums), -1)
            slots[batch.open] = np.arange(len(batch.open))
            trees = zip(
                batch.features.tolist(),
                batch.seeds,
                batch.forest.routes(bins),
                strict=True,
            )
            assignments = []
            for features, seed, (nodes, positions) in trees:
                if batch is not request.growing[-1]:
                    scores += batch.forest.values(nodes, positions)
                sampled_rows = np.flatnonzero(
                    role_masks[0]
                    & (hashes * seed <= int(request.subsample * (2**32 - 1)))
                )
                leaves = nodes.take(
                    positions.take(sampled_rows, mode="clip"), mode="clip"
                )
                np.add.at(sums, leaves, grad_hess.take(sampled_rows, mode="clip"))
                if not (
                    in_open_leaf := (row_slots := slots.take(leaves, mode="clip")) >= 0
                ).all():
                    in_open_leaf = np.flatnonzero(in_open_leaf)
                    sampled_rows = sampled_rows.take(in_open_leaf)
                    row_slots = row_slots.take(in_open_leaf)
                if len(sampled_rows):
                    assignments.append(
                        LeafAssignments(sampled_rows, row_slots, features)
                    )
            bundled_bins.fill_all(histogram, assignments, grad_hess)
            aggregates += [np.array([sums.real, sums.imag]), histogram.reshape(2, -1)]
        yield request.number, aggregates


def with_scores(orders: Sequence[Order], block: Block) -> Block:
    """Return a block with cached scores for only the requested ensembles, including their ``replayed`` trees.

    Only their labels and roles are retained. Offsets are dropped because the scores now include them.
    """
    pruned_block = {name: block[name] for name in ("levels", "starts", "draws")}
    pruned_block["labels"] = {
        request.start.label: block["labels"][request.start.label] for request in orders
    }
    pruned_block["roles"] = {
        request.start.roles: block["roles"][request.start.roles] for request in orders
    }
    return pruned_block | {
        request.number: _score_block(request, block)[2] for request in orders
    }


def _score_block(
    request: Order, block: Block
) -> tuple[np.ndarray | slice, np.ndarray, np.ndarray]:
    """Return the indices of the rows used in the fit, their column-major bins and their scores."""
    init = request.start
    roles = block["roles"][request.start.roles]
    rows = slice(None) if roles.all() else np.flatnonzero(roles)
    features = list(
        zip(
            block["levels"],
            starmap(slice, pairwise(block["starts"].tolist())),
            strict=True,
        )
    )
    columns = np.empty((len(features), len(roles[rows])), np.uint8)
    for column, (levels, cell_slice) in zip(columns, features, strict=True):
        bins = init.table.bins[cell_slice]
        column[:] = (
            levels[rows]
            if (bins == np.arange(len(bins))).all()
            else bins.take(levels[rows], mode="clip")
        )
    if (scores := block.get(request.number)) is None:
        scores = np.zeros(len(roles))
        for levels, cell_slice in features:
            scores += init.table.factors[cell_slice].take(levels, mode="clip")
        scores += init.table.intercept
        scores = scores[rows] + (
            0 if init.offset is None else block["offsets"][init.offset][rows]
        )
    return rows, columns.T, request.replayed.added_to(scores, columns.T)


def _measured(
    request: Order,
    bins: np.ndarray,
    scores: np.ndarray,
    labels: np.ndarray,
    role_masks: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Evaluate the ``unmeasured`` trees and return the updated scores and four metric arrays.

    The arrays hold the training, validation and test row counts; the total absolute difference between training scores
    and labels; the summed ``errors`` per tree and role; and the validation ``rank_counts`` per tree.
    """
    scale = request.start.scale
    forest = request.unmeasured
    targets = losses.to_price_scale(scale, labels)
    weights = role_masks.astype(float)
    is_val = role_masks[1]
    errors = []
    ranks = []
    for step in [0] if forest is None else starmap(forest.values, forest.routes(bins)):
        if errors and not step.any():
            errors = [*errors, errors[-1]]
            ranks = [*ranks, *ranks[-1:]]
            continue
        scores = scores + step
        errors.append(weights @ losses.errors(scale, scores, targets).T)
        if request.ranked:
            ranks.append(losses.rank_counts(scores[is_val], labels[is_val]))
    return scores, [
        weights.sum(axis=1),
        weights[:1] @ np.abs(scores - labels),
        np.array(errors),
        np.array(ranks),
    ]
