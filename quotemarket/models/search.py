"""Hyperparameter search by cross-validated loss. A search can be stopped and resumed at any trial."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate
from math import ceil
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log, when

from quotemarket.models.config import FOLDS, TreeParams
from quotemarket.models.examples import Examples, FitResult, FitSpec, DataSplit
from quotemarket.models.tariff_model import TariffModel
from quotemarket.sources.storage import Storage
from quotemarket.sources.tables import create_small_dataframe

_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Trial:
    """A completed trial. ``loss`` is None if there were no test rows.

    ``curves`` holds each fold's test loss before boosting and after every tree that was grown.
    """

    number: int
    session: int
    params: TreeParams
    loss: float | None
    curves: list[list[float]] = field(default_factory=list)


class TrialLog:
    """A model's completed trials, stored as one JSON file per trial."""

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._folder = folder

    def read(self) -> list[Trial]:
        records = (
            self._storage.read_json(f"{self._folder}/{name}")
            for name in self._storage.children(self._folder)
        )
        return [
            Trial(**{**record, "params": TreeParams(**record["params"])})
            for record in records
        ]

    def add(self, trial: Trial) -> None:
        self._storage.create_json(
            f"{self._folder}/trial-{trial.number:05d}.json", asdict(trial)
        )


def row_loss(model: TariffModel, label: str) -> Column:
    """Return the loss of each ``prediction``: log loss for probabilities, absolute error in currency for prices."""
    actual = model.truth(label)
    prediction = col("prediction")
    if model.scale == "chance":
        return -log(
            greatest(
                when(actual, prediction).otherwise(1 - prediction),
                lit(_MIN_PROBABILITY),
            )
        )
    return F.abs(actual - prediction)


def mean_loss(model: TariffModel, examples: Examples, label: str) -> float | None:
    return (
        model.predict_coded(examples.rows).agg(avg(row_loss(model, label))).first()[0]
    )


def fold_splits(label: str) -> list[DataSplit]:
    """Return one split per ``fold``, testing on that fold and training on the others."""
    return [
        DataSplit(label, f"fold != {fold}", f"fold = {fold}") for fold in range(FOLDS)
    ]


def tune_model(
    examples: Examples, label: str, trial_log: TrialLog, total_trials: int
) -> list[Trial]:
    """Run any of the first ``total_trials`` trials missing from the log as one session, and return all logged trials.

    The examples must have a ``fold`` column. All trials and folds share their passes over the data, and a trial is
    logged as soon as its last fold finishes. A trial pruned in the screening round is logged with its tree limit from
    that round.
    """
    completed = trial_log.read()
    space = examples.config.search
    session = max((trial.session for trial in completed), default=0) + 1
    pending_numbers = sorted(
        set(range(1, total_trials + 1)) - {trial.number for trial in completed}
    )
    trial_params = {number: space.trial(number) for number in pending_numbers}
    if space.finalists and len(trial_params) > space.finalists:
        screening_trials: list[Trial] = []
        tree_limits = {
            number: min(ceil(space.heat / p.learning_rate), p.trees)
            for number, p in trial_params.items()
        }
        screening_params = {
            number: replace(p, trees=tree_limits[number])
            for number, p in trial_params.items()
        }
        _run_trials(examples, label, session, screening_params, screening_trials.append)
        for trial in sorted(screening_trials, key=_trial_sort_key)[space.finalists :]:
            trial_log.add(trial)
            del trial_params[trial.number]
    if trial_params:
        _run_trials(examples, label, session, trial_params, trial_log.add)
    return trial_log.read()


def _run_trials(
    examples: Examples,
    label: str,
    session: int,
    trial_params: Mapping[int, TreeParams],
    on_done: Callable[[Trial], None],
) -> None:
    space, trial_numbers, splits, criterion = (
        examples.config.search,
        list(trial_params),
        fold_splits(label),
        "loss",
    )
    if space.watch_fold:
        splits = [split._replace(watched=split.tested) for split in splits]
        criterion = (
            "precision_recall_area" if examples.scale(label) == "chance" else "rmse"
        )
    fits_by_trial: dict[int, dict[int, FitResult]] = defaultdict(dict)

    def record_fit(fit_index: int, fit: FitResult) -> None:
        number = trial_numbers[fit_index // FOLDS]
        fits_by_trial[number][fit_index] = fit
        if len(fits_by_trial[number]) == FOLDS:
            fits = [fit for _, fit in sorted(fits_by_trial.pop(number).items())]
            curves = [
                [
                    step.tested_loss
                    for step in fit.history
                    if step.tested_loss is not None
                ]
                for fit in fits
            ]
            evaluated = [
                (fit, curve) for fit, curve in zip(fits, curves, strict=True) if curve
            ]
            losses = [
                curve[-1] if space.watch_fold else fit.tested_loss
                for fit, curve in evaluated
            ]
            on_done(
                Trial(
                    number,
                    session,
                    trial_params[number],
                    fmean(losses) if losses else None,
                    curves,
                )
            )

    examples.fit_all(
        [
            FitSpec(split, p, criterion)
            for p in trial_params.values()
            for split in splits
        ],
        record_fit,
    )


def _trial_sort_key(trial: Trial) -> tuple:
    return trial.loss is None, trial.loss or 0.0, trial.number


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest loss, breaking ties by the lowest trial number."""
    return min(trials, key=_trial_sort_key)


def best_params(trials: Sequence[Trial]) -> TreeParams:
    return best_trial(trials).params


def learning_curve(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, in order, with the running minimum loss as ``best_loss``."""
    best_losses = accumulate(
        (t.loss for t in trials),
        lambda *losses: min(set(losses) - {None}, default=None),
    )
    rows = [
        (
            t.number,
            t.session,
            t.params.learning_rate,
            t.params.max_depth,
            t.params.subsample,
            t.loss,
            best_loss,
        )
        for t, best_loss in zip(trials, best_losses, strict=True)
    ]
    params_ddl = "learning_rate double, max_depth int, subsample double"
    return create_small_dataframe(
        spark,
        rows,
        f"trial int, session int, {params_ddl}, loss double, best_loss double",
    )


def fold_curves(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial and fold: hyperparameters, the fold's per-tree ``losses`` and the trial's ``loss``."""
    ddl_by_param = {
        "learning_rate": "learning_rate double",
        "trees": "tree_limit int",
        "max_depth": "max_depth int",
        "subsample": "row_share double",
        "feature_share": "feature_share double",
        "min_leaf_weight": "min_leaf_weight int",
        **{name: f"{name} double" for name in ("min_gain", "l1", "l2")},
    }
    best = best_trial(trials)
    rows = [
        (
            trial.number,
            fold,
            *(getattr(trial.params, name) for name in ddl_by_param),
            curve,
            trial.loss,
            trial is best,
        )
        for trial in trials
        for fold, curve in enumerate(trial.curves)
    ]
    columns = [
        "trial int",
        "fold int",
        *ddl_by_param.values(),
        "losses array<double>",
        "loss double",
        "is_best boolean",
    ]
    return create_small_dataframe(spark, rows, ", ".join(columns))
