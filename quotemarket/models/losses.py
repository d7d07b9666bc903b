"""Loss functions and evaluation metrics."""

import numpy as np

# Ranking metrics use this many log-odds bins between -_MAX_RANKED_SCORE and _MAX_RANKED_SCORE.
RANK_BINS = 1024
_MAX_RANKED_SCORE = 10.0
# Cap exponents so that squared prices don't overflow.
_MAX_EXPONENT = 300.0
_MIN_HESSIAN = 1e-12


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(scores, -_MAX_EXPONENT)))


def loss_derivatives(
    loss: str, scores: np.ndarray, labels: np.ndarray, unit: float
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return per-row gradients and Hessians for steps in multiples of ``unit``. None means a constant Hessian of 1.

    The absolute loss has a zero second derivative, so it uses the Hessian of the quadratic tangent at the row's error,
    capped at the value for an error of one unit. With a typical error as the unit, a leaf's Newton step then
    approximates its median.
    """
    if loss == "logistic":
        probabilities = sigmoid(scores)
        return probabilities - labels, np.maximum(
            probabilities * (1 - probabilities), _MIN_HESSIAN
        )
    errors = (scores - labels) / unit
    return (
        (errors, None)
        if loss == "squared"
        else (np.sign(errors), 1 / np.maximum(np.abs(errors), 1))
    )


def to_price_scale(scale: str, scores: np.ndarray) -> np.ndarray:
    """Convert log-scale scores or labels back to prices. Values on other scales are returned unchanged."""
    if scale not in ("log", "logged"):
        return scores
    return (np.sinh if scale == "log" else np.exp)(
        scores.clip(-_MAX_EXPONENT, _MAX_EXPONENT)
    )


def errors(scale: str, scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return two rows: log losses or absolute price errors, then squared errors of the probabilities or prices."""
    if scale == "chance":
        log_losses = (
            np.log1p(np.exp(-np.abs(scores))) + np.maximum(scores, 0) - targets * scores
        )
        return np.array([log_losses, np.square(sigmoid(scores) - targets)])
    abs_errors = np.abs(to_price_scale(scale, scores) - targets)
    return np.array([abs_errors, np.square(abs_errors)])


def rank_counts(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Count negatives and positives per log-odds bin, in descending score order. Counts can be summed across tasks."""
    ranks = ((_MAX_RANKED_SCORE - scores) * (RANK_BINS / _MAX_RANKED_SCORE / 2)).clip(
        0, RANK_BINS - 1
    )
    return np.bincount(
        (ranks + labels * RANK_BINS).astype(int), minlength=2 * RANK_BINS
    ).reshape(2, -1)


def precision_recall_area(counts: np.ndarray) -> float:
    """Compute average precision from the output of ``rank_counts``. Return 0 if there are no positives."""
    precisions = counts[1].cumsum() / np.maximum(counts.sum(axis=0).cumsum(), 1)
    return float(precisions @ counts[1] / max(counts[1].sum(), 1))
