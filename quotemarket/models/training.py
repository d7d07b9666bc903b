"""End-to-end model training: hyperparameter search, validation, out-of-fold predictions, metrics and persistence."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, when

from quotemarket.datasets.roles import Dataset, ColumnRoles
from quotemarket.functions.columns import column, quoted
from quotemarket.functions.numbers import deterministic_uniform
from quotemarket.models.coding import FeatureEncoder
from quotemarket.models.config import FOLDS, VALIDATION_SHARE, ModelConfig, TreeParams
from quotemarket.models.examples import Examples, FitResult, FitSpec, DataSplit
from quotemarket.models.leaderboard import Leaderboard
from quotemarket.models.search import Trial, best_params, fold_splits, tune_model
from quotemarket.models.store import ModelStore
from quotemarket.models.tariff_model import TariffModel
from quotemarket.operators.classification_metrics import binary_metrics, score_levels
from quotemarket.operators.loadings import attach_loadings, net_of_loadings
from quotemarket.operators.ordering import drop_copies, deduplicate_to_parquet
from quotemarket.operators.predictions import with_error_labels
from quotemarket.operators.regression_metrics import cv_summary, error_metrics
from quotemarket.operators.reshape import add_codegen_barrier
from quotemarket.operators.sampling import folds_within, held_out, stratified_folds
from quotemarket.session import run_concurrently
from quotemarket.sources.files import union_snapshots
from quotemarket.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

LABEL_COLUMN = "label"
# Quotes with the same value in this column are variations of one profile.
SWEEP_BASE_COLUMN = "base_profile"
# Flags holdout rows, which are excluded from tuning and used to validate the best hyperparameters.
HOLDOUT_COLUMN = "_set_aside"
_TUNING_SPLIT = DataSplit(LABEL_COLUMN, f"not {HOLDOUT_COLUMN}", HOLDOUT_COLUMN)


@dataclass(frozen=True)
class TrainingResult:
    """The final model, each row's ``label``, ``fold`` and out-of-fold ``prediction``, and the evaluation metrics."""

    model: TariffModel
    predictions: DataFrame
    report: dict[str, Any]


def deduplicate_quotes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Select the key and columns, deduplicate and checkpoint. Duplicate quotes would leak labels across folds."""
    return deduplicate_to_parquet(
        add_codegen_barrier(df.select(*map(quoted, dict.fromkeys([key, *columns])))),
        key,
    )


def split_group_key(key: str, together: str | None) -> Column:
    """Return the key for random splits: the group column ``together`` where set (as in a sweep), else the row key."""
    if together is None:
        return column(key)
    return struct(
        column(together),
        when(column(together).isNull(), column(key)),
        column(together).isNull(),
    )


def group_fold(key: str, together: str) -> Column:
    """Assign all rows of a group to the same random fold, so near-duplicates don't leak prices across folds."""
    return (
        deterministic_uniform("folds", split_group_key(key, together)) * FOLDS
    ).cast("int")


def encode_with_folds(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    config: ModelConfig,
    keep: Sequence[str] = (),
    together: str | None = None,
) -> Examples:
    """Encode rows with a ``label`` and assign each a ``fold``, by group or stratified by label class or decile."""
    if together is not None:
        assign_folds = partial(df.withColumn, "fold", group_fold(key, together))
        keep = [*keep, together]
    elif dict(df.dtypes)[LABEL_COLUMN] == "boolean":
        assign_folds = partial(folds_within, df, key, LABEL_COLUMN, FOLDS)
    else:
        assign_folds = partial(stratified_folds, df, key, LABEL_COLUMN, FOLDS)
    folds_df, encoder = run_concurrently(
        df.sparkSession, [assign_folds, partial(FeatureEncoder.fit, df, features)]
    )
    folds_df = folds_df.withColumn(
        HOLDOUT_COLUMN, held_out(split_group_key(key, together), VALIDATION_SHARE)
    )
    return Examples.encode(
        folds_df,
        encoder,
        config,
        [key, *keep, LABEL_COLUMN, "fold", HOLDOUT_COLUMN],
        split_group_key(key, together),
    )


def fit_with_folds(
    examples: Examples, params: TreeParams, *final_splits: DataSplit
) -> list[tuple[FitResult, DataFrame]]:
    """Return each split's fit and the ``cross_validate`` result for its label. All fits share their data passes."""
    splits = [
        split
        for final_split in final_splits
        for split in (final_split, *fold_splits(final_split.label))
    ]
    fits = batched(
        examples.fit_all([FitSpec(split, params) for split in splits]), 1 + FOLDS
    )
    return [
        (final_fit, _predict_out_of_fold(examples, fold_fits))
        for final_fit, *fold_fits in fits
    ]


def cross_validate(
    examples: Examples, params: TreeParams, label: str = LABEL_COLUMN
) -> DataFrame:
    """Add an out-of-fold ``prediction`` to every row. Its fold is used for neither training nor early stopping."""
    return _predict_out_of_fold(
        examples,
        examples.fit_all([FitSpec(split, params) for split in fold_splits(label)]),
    )


def _predict_out_of_fold(examples: Examples, fits: Sequence[FitResult]) -> DataFrame:
    fold_models = enumerate(fit.model for fit in fits)
    return union_snapshots(
        model.predict_coded(examples.rows.where(f"fold = {fold}"))
        for fold, model in fold_models
    )


def train_untuned(
    examples: Examples, key: str, labels: Mapping[str, str], store: ModelStore
) -> list[DataFrame]:
    """Train and save a price model per target with default hyperparameters, and return the out-of-fold predictions."""

    def save(target: str, fit: FitResult, oof_df: DataFrame) -> DataFrame:
        actual = fit.model.truth(labels[target]).alias(LABEL_COLUMN)
        store.save(
            target, "price", fit.model, oof_df.select(key, actual, "fold", "prediction")
        )
        return store.predictions(target, "price")

    results = zip(
        labels,
        fit_with_folds(examples, TreeParams(), *map(DataSplit, labels.values())),
        strict=True,
    )
    return run_concurrently(
        examples.rows.sparkSession,
        (partial(save, target, *result) for target, result in results),
    )


def search_hyperparameters(
    examples: Examples, store: ModelStore, model_id: tuple[str, str], total_trials: int
) -> list[Trial]:
    """Run or resume a model's hyperparameter search up to ``total_trials`` trials, excluding the holdout rows."""
    return tune_model(
        examples.where(_TUNING_SPLIT.seen),
        LABEL_COLUMN,
        store.trials(*model_id),
        total_trials,
    )


def refit(
    examples: Examples, store: ModelStore, model_id: tuple[str, str], params: TreeParams
) -> dict[str, Any]:
    """Fit a model on the rows used for tuning, save it and return its holdout metrics."""
    [fit] = examples.fit_all([FitSpec(_TUNING_SPLIT, params)])
    report = _validation_metrics(fit)
    if fit.model.scale == "chance":
        report |= _cv_metrics(
            fit.model.predict_coded(examples.rows.where(HOLDOUT_COLUMN)), is_chance=True
        )
    store.save(*model_id, fit.model, report=report)
    logger.info(
        "Refitted the %s model of %s with %s: %s",
        model_id[1],
        model_id[0],
        fit.model.params,
        report,
    )
    return report


def _validation_metrics(fit: FitResult) -> dict[str, Any]:
    baseline_loss = fit.history[0].tested_loss if fit.history else None
    return {
        "trees": fit.model.params.trees,
        "validation_loss": fit.tested_loss,
        "loss_without_trees": baseline_loss,
    }


def _cv_metrics(predictions_df: DataFrame, is_chance: bool) -> dict[str, Any]:
    if is_chance:
        scored_df = predictions_df.withColumnsRenamed(
            {LABEL_COLUMN: "positive", "prediction": "score"}
        )
        return binary_metrics(score_levels(scored_df, []), []).first().asDict()
    pairs_df = predictions_df.withColumnRenamed(LABEL_COLUMN, "actual")
    overall_metrics, fold_metrics = run_concurrently(
        pairs_df.sparkSession,
        [cv_summary(pairs_df, []).first, error_metrics(pairs_df, ["fold"]).collect],
    )
    return {
        **overall_metrics.asDict(),
        "by_fold": [row.asDict() for row in sorted(fold_metrics)],
    }


def _train(
    examples: Examples,
    columns: Sequence[str],
    store: ModelStore,
    model_id: tuple[str, str],
) -> TrainingResult:
    """Tune, fit, evaluate and save a model. Retraining a saved model resumes its search with one more trial."""
    total_trials = max(
        examples.config.trials,
        len(store.trials(*model_id).read()) + store.has(*model_id),
    )
    params = best_params(
        search_hyperparameters(examples, store, model_id, total_trials)
    )
    [(fit, oof_df)] = fit_with_folds(examples, params, _TUNING_SPLIT)
    model = fit.model
    predictions_df = checkpoint(
        oof_df.select(
            *columns,
            model.truth(LABEL_COLUMN).alias(LABEL_COLUMN),
            "fold",
            "prediction",
        )
    )
    report = _validation_metrics(fit) | _cv_metrics(
        predictions_df, model.scale == "chance"
    )
    store.save(*model_id, model, predictions_df, report)
    logger.info(
        "Trained the %s model of %s with %s: %s",
        model_id[1],
        model_id[0],
        model.params,
        report,
    )
    return TrainingResult(model, predictions_df, report)


def _quote_examples(df: DataFrame, roles: ColumnRoles, config: ModelConfig) -> Examples:
    features = config.select_features(roles.model)
    group_col = SWEEP_BASE_COLUMN if SWEEP_BASE_COLUMN in df.columns else None
    quotes_df = deduplicate_quotes(
        df, roles.key, [LABEL_COLUMN, *features, group_col or roles.key]
    )
    return encode_with_folds(quotes_df, roles.key, features, config, together=group_col)


def price_examples(
    dataset: Dataset, target: str, config: ModelConfig, factors: DataFrame | None = None
) -> Examples:
    """Build examples from the quotes a competitor priced, labelled with the price net of known loading ``factors``."""
    dataset = dataset.load_features(target)
    config = replace(config, logged=config.logged or target.startswith("log_"))
    net_price = net_of_loadings(target, f"{target}_added", f"{target}_multiplier")
    labelled_df = attach_loadings(dataset.rows, factors, [target]).withColumn(
        LABEL_COLUMN, net_price
    )
    return _quote_examples(labelled_df, dataset.roles, config)


def presence_examples(dataset: Dataset, target: str, config: ModelConfig) -> Examples:
    """Build examples from all quotes, labelled with whether a competitor offers a price."""
    dataset = dataset.load_features(target, drop_null=False)
    return _quote_examples(
        dataset.rows.withColumn(LABEL_COLUMN, column(target).isNotNull()),
        dataset.roles,
        config,
    )


def error_examples(
    pairs_df: DataFrame, key: str, features: Sequence[str], config: ModelConfig
) -> Examples:
    """Build examples from out-of-fold price predictions, labelled with whether the error is in the top quartile."""
    features = config.select_features(features)
    df = with_error_labels(
        pairs_df.select(key, "actual", "prediction", *map(column, features))
    ).drop("prediction")
    return encode_with_folds(df, key, features, config, keep=["abs_error"])


def train_price_model(
    dataset: Dataset,
    target: str,
    config: ModelConfig,
    store: ModelStore,
    factors: DataFrame | None = None,
    leaderboard: Leaderboard | None = None,
    data_version: str = "v1",
) -> TrainingResult:
    """Train a model of a competitor's price net of known loading ``factors`` and record its error on the leaderboard.

    A ``log_`` target is fitted without further transformation, but predicted and evaluated in currency units. All
    quotes of a sweep stay in the same fold.
    """
    result = _train(
        price_examples(dataset, target, config, factors),
        [dataset.roles.key],
        store,
        (target, "price"),
    )
    if leaderboard is not None and result.report["mae_percent"] is not None:
        leaderboard.record(
            target, config.name, data_version, round(result.report["mae_percent"], 2)
        )
    return result


def train_presence_model(
    dataset: Dataset, target: str, config: ModelConfig, store: ModelStore
) -> TrainingResult:
    """Train a classifier for the probability that a competitor offers a price."""
    return _train(
        presence_examples(dataset, target, config),
        [dataset.roles.key],
        store,
        (target, "presence"),
    )


def train_error_model(
    pairs_df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    config: ModelConfig,
    store: ModelStore,
) -> TrainingResult:
    """Train a classifier for the probability of a top-quartile error, using a price model's out-of-fold predictions."""
    return _train(
        error_examples(pairs_df, key, features, config),
        [key, "abs_error"],
        store,
        (target, "error"),
    )


def load_prediction_pairs(
    dataset: Dataset, target: str, store: ModelStore, kind: str = "price"
) -> DataFrame:
    """Load a saved model's out-of-fold actual/prediction pairs, joined with the features of their quotes."""
    roles = dataset.roles.for_target(target)
    features_df = drop_copies(
        dataset.rows.select(*map(quoted, [roles.key, *roles.model])), roles.key
    )
    return (
        store.predictions(target, kind)
        .withColumnRenamed(LABEL_COLUMN, "actual")
        .join(features_df, roles.key)
    )
