"""Model configuration: feature selection, tree hyperparameters and the hyperparameter search space."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from random import Random

logger = logging.getLogger(__name__)

FOLDS = 4
VALIDATION_SHARE = 0.1


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for a single fit.

    ``trees`` is the maximum number of trees; on a fitted model it is the number retained. ``patience`` is the number
    of trees allowed without improvement before early stopping. ``subsample`` and ``feature_share`` are the fractions of
    rows and features sampled per tree. ``loss`` is 'squared' or 'absolute' for prices, and always 'logistic' for
    boolean labels.

    ``min_leaf_weight`` is the minimum Hessian sum per leaf; each row contributes up to 1 for a price and
    ``p * (1 - p)`` for a probability. ``min_gain`` is the minimum reduction in total loss required to split. ``l1`` and
    ``l2`` penalise absolute and half squared leaf values. For prices, these last three are expressed in units of the
    typical error, so they are independent of currency and scale.

    ``table_penalty`` multiplies the configuration's ``credibility``. ``stride`` is the cumulative fraction of a full
    Newton step after which gradients are recomputed; 0 recomputes them after every tree.
    """

    learning_rate: float = 0.15
    max_depth: int = 4
    subsample: float = 0.8
    trees: int = 1000
    patience: int = 20
    feature_share: float = 1.0
    loss: str = "squared"
    min_leaf_weight: float = 5
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 10.0
    table_penalty: float = 1.0
    stride: float = 0.5

    def __post_init__(self) -> None:
        if self.loss not in ("squared", "absolute", "logistic"):
            raise ValueError(f"Unknown loss {self.loss!r}")
        if not all(
            0 < value <= 1
            for value in (self.learning_rate, self.subsample, self.feature_share)
        ):
            raise ValueError(
                "The learning rate and the shares of rows and features must be above 0 and at most 1"
            )
        if (
            min(self.max_depth, self.patience) < 1
            or min(self.trees, self.min_gain, self.l1, self.l2) < 0
        ):
            raise ValueError(
                "Depth and patience must be at least 1, and no limit or penalty may be negative"
            )


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter search space: continuous ranges, then discrete choices, and a fixed ``patience``.

    With ``standard_first``, trial 1 uses the default hyperparameters. Early stopping normally uses a holdout of the
    training rows, and the ensemble is truncated to its best iteration. With ``watch_fold`` it uses PR AUC or RMSE on
    the held-out fold instead, and the model is evaluated at its last iteration to avoid an optimistic bias.

    All trials first run a screening round, limited to the number of trees whose learning rates sum to ``heat``. Only
    the top ``finalists`` then train until early stopping, which saves most of the runtime on large tables. If
    ``finalists`` is None, every trial is trained in full.
    """

    learning_rate: Sequence[float] = (0.01, 0.3)
    subsample: Sequence[float] = (0.1, 1.0)
    feature_share: Sequence[float] = (0.1, 1.0)
    min_gain: Sequence[float] = (0.0, 2.0)
    l1: Sequence[float] = (0.0, 5.0)
    l2: Sequence[float] = (0.0, 50.0)
    max_depth: Sequence[int] = range(2, 11)
    trees: Sequence[int] = range(100, 1600, 50)
    min_leaf_weight: Sequence[int] = range(1, 11)
    loss: Sequence[str] = ("squared", "absolute")
    table_penalty: Sequence[float] = (0.2, 1.0, 3.0)
    patience: int = TreeParams.patience
    standard_first: bool = True
    watch_fold: bool = False
    finalists: int | None = 2
    heat: float = 1.5

    def trial(self, trial_number: int) -> TreeParams:
        """Sample hyperparameters seeded only by the trial number, so a search can run in parallel and be resumed."""
        if trial_number == 1 and self.standard_first:
            return TreeParams(patience=self.patience)
        rng = Random(trial_number)
        continuous_params = (
            "learning_rate",
            "subsample",
            "feature_share",
            "min_gain",
            "l1",
            "l2",
        )
        discrete_params = (
            "max_depth",
            "trees",
            "min_leaf_weight",
            "loss",
            "table_penalty",
        )
        return TreeParams(
            **{name: rng.uniform(*getattr(self, name)) for name in continuous_params},
            **{name: rng.choice(getattr(self, name)) for name in discrete_params},
            patience=self.patience,
        )


@dataclass(frozen=True)
class ModelConfig:
    """A named model configuration.

    ``include`` or ``exclude`` selects features. ``monotone`` maps numeric features to monotonic constraints: 1 for
    non-decreasing and -1 for non-increasing. ``multiplicative`` fits prices on a log scale, matching how tariffs are
    built, and ``logged`` indicates that the label is already the natural logarithm of a price. ``credibility`` is the
    row count at which a feature level's effect is shrunk by half. Without a ``rating_table``, boosting starts from a
    constant.

    The hyperparameter search runs ``trials`` trials from ``search`` and cross-validates each on all folds.
    """

    name: str = "empty_config"
    include: Sequence[str] | None = None
    exclude: Sequence[str] | None = None
    monotone: Mapping[str, int] = field(default_factory=dict)
    multiplicative: bool = True
    logged: bool = False
    credibility: float = 3.0
    rating_table: bool = True
    trials: int = 20
    search: SearchSpace = SearchSpace()

    def __post_init__(self) -> None:
        if self.include is not None and self.exclude is not None:
            raise ValueError(
                "Give features to include or features to exclude, not both"
            )
        if any(direction not in (1, -1) for direction in self.monotone.values()):
            raise ValueError("A monotone direction is 1 or -1")
        if self.trials < 1:
            raise ValueError("A search needs a trial")

    def select_features(self, available: Sequence[str]) -> list[str]:
        """Return the training features. Raise if a required feature is missing; only warn if an excluded one is."""
        if missing := [name for name in self.exclude or () if name not in available]:
            logger.warning("The excluded features %s are absent anyway", missing)
        selected = list(
            self.include
            or (name for name in available if name not in (self.exclude or ()))
        )
        if missing := [
            name
            for name in [*selected, *self.monotone]
            if name not in available or name not in selected
        ]:
            raise ValueError(
                f"The configuration {self.name} needs the absent features {missing}"
            )
        return selected


# Residuals are mostly noise, so an error model needs far more rows per feature level than a price model.
ERROR_MODEL = ModelConfig("errors", credibility=100.0)
