"""Join stored predictions to their quotes. Later runs supersede earlier ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, when

from quotemarket.functions.columns import ColumnLike, column
from quotemarket.functions.prices import rank1_price
from quotemarket.operators.cleaning import drop_negative_predictions
from quotemarket.operators.quantiles import flag_above_quantile
from quotemarket.operators.regression_metrics import error_metrics
from quotemarket.operators.reshape import unpivot_non_null
from quotemarket.sources.workspace import checkpoint

# An insurer is expected to make an offer if its presence model's probability exceeds this threshold.
OFFER_THRESHOLD = 0.5

# Errors above this percentile are labeled as large.
LARGE_ERROR_PERCENTILE = 75


def _with_actual(
    predictions: DataFrame,
    quotes: DataFrame,
    model_kind: str,
    targets: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    actual = coalesce(
        *(when(col("target_variable") == target, column(target)) for target in targets)
    )
    valid_predictions = predictions.where(
        (col("model_kind") == model_kind) & col("prediction").isNotNull()
    )
    joined = valid_predictions.join(
        quotes.select("id_case", *map(column, [*targets, *features])), "id_case"
    )
    return joined.withColumn("actual", actual).drop(*targets)


def price_pairs(
    predictions: DataFrame,
    quotes: DataFrame,
    targets: Sequence[str],
    features: Sequence[str] = (),
) -> DataFrame:
    """Join price predictions to their quote's features and ``actual`` price, dropping rows without an actual."""
    return _with_actual(predictions, quotes, "price", targets, features).where(
        col("actual").isNotNull()
    )


def presence_cases(
    predictions: DataFrame, quotes: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Join presence predictions to quotes as ``score``, labeled ``positive`` if the insurer made an offer."""
    joined = _with_actual(predictions, quotes, "presence", targets, ())
    return joined.withColumnRenamed("prediction", "score").withColumn(
        "positive", col("actual").isNotNull()
    )


def latest_price_run(predictions: DataFrame, target: str) -> DataFrame:
    """Return the predictions from the target's latest price model run. Raise ``LookupError`` if there are none."""
    runs = predictions.where(
        (col("model_kind") == "price") & (col("target_variable") == target)
    )
    latest_run_id = runs.agg(F.max("run_id")).first()[0]
    if latest_run_id is None:
        raise LookupError(
            f"No price model of {target} has stored predictions; train one first"
        )
    return runs.where(col("run_id") == latest_run_id)


def _latest_prediction(condition: Column) -> Column:
    return max_by("prediction", when(condition, col("run_id")))


def pivot_predictions(predictions: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Pivot each target's latest price prediction to one row per quote. ``outputs`` maps new columns to targets."""
    latest = (
        _latest_prediction(col("target_variable") == target).alias(name)
        for name, target in outputs.items()
    )
    return predictions.where("model_kind = 'price'").groupBy("id_case").agg(*latest)


def attach_predictions(
    quotes: DataFrame, predictions: DataFrame, outputs: Mapping[str, str]
) -> DataFrame:
    """Right-join quotes to predictions, one column per model. Unmatched predictions have ``has_quote`` set to false."""
    flagged = quotes.withColumn("has_quote", lit(True))
    return flagged.join(
        pivot_predictions(predictions, outputs), "id_case", "right"
    ).fillna({"has_quote": False})


def presence_gate(
    price: ColumnLike, score: ColumnLike, threshold: float = OFFER_THRESHOLD
) -> Column:
    """Return the price, or null if the insurer is unlikely to make an offer. A null score keeps the price."""
    return when(column(score) <= threshold, None).otherwise(column(price))


def gate_predictions(
    predictions: DataFrame, threshold: float = OFFER_THRESHOLD
) -> DataFrame:
    """Mask the latest price predictions by presence score and drop quotes left with a negative price.

    Adds each quote's lowest remaining price. At that point a quote has one row per target, so its window is small.
    """
    is_price = col("model_kind") == "price"
    latest = predictions.groupBy("id_case", "target_variable").agg(
        F.max(is_price).alias("is_priced"),
        _latest_prediction(col("model_kind") == "presence").alias("offer_score"),
        _latest_prediction(is_price).alias("price"),
    )
    masked = (
        latest.where("is_priced")
        .drop("is_priced")
        .withColumn("price", presence_gate("price", "offer_score", threshold))
    )
    with_min_price = masked.withColumn(
        "rank1_price", F.min("price").over(Window.partitionBy("id_case"))
    )
    return drop_negative_predictions(with_min_price, ["rank1_price"])


def rank1_estimates(
    predictions: DataFrame, quotes: DataFrame, price_cols: Sequence[str]
) -> DataFrame:
    """Return two predictions of each quote's lowest price, one row per ``method``.

    'direct' comes from a model trained on that price; 'ensemble' is the minimum across all insurers' price models.
    """
    valid = predictions.where(
        "prediction is not null and model_kind in ('rank1', 'price')"
    )
    latest = valid.groupBy("id_case", "model_kind", "target_variable").agg(
        expr("max_by(prediction, run_id) as said")
    )
    estimates = latest.groupBy("id_case").agg(
        expr("min(if(model_kind = 'rank1', said, null)) as direct"),
        expr("min(if(model_kind = 'price', said, null)) as ensemble"),
    )
    joined = estimates.join(
        quotes.select("id_case", rank1_price(price_cols).alias("actual")).dropna(),
        "id_case",
    )
    return unpivot_non_null(
        joined, ["id_case", "actual"], ["direct", "ensemble"], "method", "prediction"
    )


def rank1_comparison(
    predictions: DataFrame, quotes: DataFrame, price_cols: Sequence[str]
) -> DataFrame:
    """Compute error metrics for ``rank1_estimates``, one row per method."""
    metrics = error_metrics(
        rank1_estimates(predictions, quotes, price_cols), ["method"]
    )
    return metrics.select(
        "method", "n", "mae", "mae_std", "mape", "mape_std", "mae_percent"
    )


def with_error_labels(
    pairs: DataFrame, percentile: int = LARGE_ERROR_PERCENTILE
) -> DataFrame:
    """Add ``abs_error`` and a ``label`` that is true when the error is strictly above the given percentile."""
    errors = checkpoint(
        pairs.withColumn("abs_error", F.abs(col("actual") - col("prediction")))
    )
    return flag_above_quantile(errors, "abs_error", percentile, "label")
