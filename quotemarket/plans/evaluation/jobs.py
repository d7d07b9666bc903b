"""Evaluate models on their stored out-of-fold predictions. Each job processes all runs in a single pass."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemarket.functions.prices import rank1_price
from quotemarket.market import price_columns
from quotemarket.models.leaderboard import Leaderboard, run_errors
from quotemarket.models.report import RUN_KEY, probability_tables, price_tables
from quotemarket.operators import classification_metrics as classification
from quotemarket.operators import market_views, predictions
from quotemarket.operators import regression_metrics as regression
from quotemarket.operators.ordering import with_row_ids
from quotemarket.plans import inputs
from quotemarket.sources.reports import (
    ReportStore,
    load_predictions,
    published,
    save_predictions,
)
from quotemarket.sources.tables import load_table
from quotemarket.sources.workspace import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)

# Data version of the models currently in use.
CURRENT_VERSION = "v12"

# Features used to segment errors, and features included in the largest-errors report.
NUMERIC_FEATURES = ("contractor_age", "vehicle_age", "vehicle_power", "vehicle_value")
CATEGORICAL_FEATURES = (
    "vehicle_maker",
    "vehicle_model",
    "vehicle_fuel_type",
    "bonus_malus_current",
)
PROFILE_FEATURES = ("contractor_age", "vehicle_maker", "vehicle_value")


def _load_predictions(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    return load_table(spark, data_dir, "stored_predictions").where(
        col("data_version") == version
    )


def _prediction_column_mapping() -> dict[str, str]:
    return {
        f"{insurer}_prediction": price_col
        for insurer, price_col in price_columns().items()
    }


def attach_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = CURRENT_VERSION,
) -> DataFrame:
    """Save a version's price predictions by model, then publish them joined to the quotes, one column per insurer."""
    folder = resolve_output_folder(spark, "predictions", output_dir)
    save_predictions(
        _load_predictions(spark, data_dir, version).where("model_kind = 'price'"),
        f"{folder}/by_model",
    )
    min_price = rank1_price(list(price_columns().values())).alias("rank1_price")
    quotes = load_table(spark, data_dir, "crawl_quotes").select(
        "id_case", "contractor_age", min_price
    )
    column_mapping = _prediction_column_mapping()
    joined = predictions.attach_predictions(
        quotes, load_predictions(spark, f"{folder}/by_model"), column_mapping
    )
    joined = joined.select(
        "id_case", "has_quote", "contractor_age", "rank1_price", *column_mapping
    )
    return published(joined, f"{folder}/quotes_with_predictions")


def gate_predictions(
    spark: SparkSession, data_dir: str, version: str = CURRENT_VERSION
) -> DataFrame:
    """Return a version's predicted prices, nulling unlikely offers and dropping quotes with a negative price."""
    return predictions.gate_predictions(_load_predictions(spark, data_dir, version))


def regression_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the report tables for all price models and return the error overview."""
    features = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    pairs = inputs.price_pairs(spark, data_dir, features)
    pairs = checkpoint(
        pairs.select("run_id", "id_case", "actual", "prediction", *features)
    )
    tables = price_tables(pairs, "id_case", NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    report = ReportStore(
        spark, resolve_output_folder(spark, "reports", output_dir)
    ).publish(tables)
    return report["error_overview"].drop("mse_percent", "mape_std")


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the report tables for all presence models and return their metrics."""
    score_levels = classification.score_levels(
        inputs.load_labeled_presence_scores(spark, data_dir), RUN_KEY
    )
    report_store = ReportStore(
        spark, resolve_output_folder(spark, "reports", output_dir)
    )
    return report_store.publish(probability_tables(score_levels))["metrics"]


def update_error_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_per_update: int = 12,
) -> DataFrame:
    """Add all stored runs to the leaderboard in batches, oldest first, so a failure loses only the current batch."""
    leaderboard = Leaderboard(
        spark, resolve_output_folder(spark, "leaderboard", output_dir)
    )
    runs = with_row_ids(
        run_errors(inputs.price_pairs(spark, data_dir)), ["run_id"], "turn"
    )
    for offset in range(0, runs.count(), runs_per_update):
        leaderboard.update(
            runs.where(col("turn").between(offset, offset + runs_per_update - 1)).drop(
                "turn"
            )
        )
    leaderboard.export_view()
    return leaderboard.table()


def compare_rank1_with_ensemble(
    spark: SparkSession, data_dir: str, version: str = CURRENT_VERSION
) -> DataFrame:
    """Compare predicting the lowest market price directly with taking the minimum of the per-insurer predictions."""
    stored_predictions = _load_predictions(spark, data_dir, version)
    quotes = load_table(spark, data_dir, "crawl_quotes")
    if stored_predictions.where(
        "model_kind = 'rank1' and prediction is not null"
    ).isEmpty():
        logger.warning(
            "No rank-1 model of %s has stored predictions; only the ensemble is measured",
            version,
        )
    return predictions.rank1_comparison(
        stored_predictions, quotes, list(price_columns().values())
    )


def rank_share_shift(
    spark: SparkSession, data_dir: str, version: str = CURRENT_VERSION
) -> DataFrame:
    """Compare each insurer's actual and predicted share of each price rank."""
    actual_cols = price_columns()
    prediction_cols = _prediction_column_mapping()
    predicted = predictions.pivot_predictions(
        _load_predictions(spark, data_dir, version), prediction_cols
    )
    joined = load_table(spark, data_dir, "crawl_quotes").join(predicted, "id_case")
    return market_views.rank_share_shift(
        joined, actual_cols, dict(zip(actual_cols, prediction_cols, strict=True))
    )


def benchmark_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark all runs of each price model on the same quotes and against the error target."""
    return regression.benchmark_models(inputs.price_pairs(spark, data_dir))


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each price model's errors across folds, excluding zero actuals, whose relative error is undefined."""
    return regression.cv_summary(
        inputs.price_pairs(spark, data_dir).where("actual != 0"), RUN_KEY
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of each price model's signed, absolute and relative errors."""
    return regression.error_quantiles(inputs.price_pairs(spark, data_dir), RUN_KEY)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each price model's errors, for when a full sort is too expensive."""
    return regression.approx_error_quantiles(
        inputs.price_pairs(spark, data_dir), RUN_KEY
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each price model's percentage errors over a central range around zero."""
    return regression.error_histogram(inputs.price_pairs(spark, data_dir), RUN_KEY)


def quantile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Q-Q table of actual and predicted prices to show whether a model compresses the tails."""
    return regression.qq_table(inputs.price_pairs(spark, data_dir), RUN_KEY)


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten quotes with the largest errors for each price model."""
    top_errors = regression.largest_errors(
        inputs.price_pairs(spark, data_dir, PROFILE_FEATURES), RUN_KEY, "id_case"
    )
    return top_errors.select(
        "run_id", "place", "id_case", "actual", "prediction", "error", *PROFILE_FEATURES
    )


def calibration_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual and predicted prices in twenty quantile bins of each numeric feature."""
    pairs = inputs.price_pairs(spark, data_dir, NUMERIC_FEATURES)
    return regression.calibration_numeric(pairs, RUN_KEY, NUMERIC_FEATURES)


def calibration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual and predicted prices for each maker, model, fuel type and bonus-malus class."""
    pairs = inputs.price_pairs(spark, data_dir, CATEGORICAL_FEATURES)
    return regression.calibration_category(pairs, RUN_KEY, CATEGORICAL_FEATURES)


def worst_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten categories with the largest mean error per price model and categorical feature."""
    return regression.worst_segments(
        calibration_by_category(spark, data_dir), RUN_KEY
    ).select(
        "run_id",
        "feature",
        "segment",
        "place",
        "n",
        "mean_actual",
        "mean_prediction",
        "mean_error",
        "contribution",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each presence model."""
    return classification.roc_curve(
        classification.score_levels(
            inputs.load_labeled_presence_scores(spark, data_dir), RUN_KEY
        ),
        RUN_KEY,
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each presence model's score distribution by true label (offered or declined)."""
    counts = checkpoint(
        classification.score_counts(
            inputs.load_labeled_presence_scores(spark, data_dir), RUN_KEY
        )
    )
    return classification.score_distribution(counts, RUN_KEY)
