"""Error metrics and diagnostics for price regression models.

The operators take ``pairs``: rows with an ``actual`` and a ``prediction``. ``by`` lists the grouping columns that
identify a model, so all models are evaluated in the same pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    row_number,
    when,
)

from quotemarket.functions.numbers import count_edges_below, histogram_bin
from quotemarket.operators.bounded import broadcast_if_small
from quotemarket.operators.joins import filter_complete_groups
from quotemarket.operators.ordering import top_k_per_group
from quotemarket.operators.profiling import fill_empty_bins, unpivot_features
from quotemarket.operators.quantiles import (
    cumulative_counts,
    exact_quantiles,
    quantile_edges,
    quantiles_from_counts,
    selected_quantiles,
)
from quotemarket.operators.reshape import unpivot_non_null
from quotemarket.sources.workspace import checkpoint

# Percentiles reported in the error quantile table.
ERROR_LEVELS = (0, 1, 3, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 97, 99, 100)

# Maximum acceptable mean absolute error, as a percentage of the mean price.
ERROR_GOAL_PERCENT = 3

_ERROR = "(actual - prediction)"
_RELATIVE_ERROR = f"try_divide({_ERROR}, actual)"
_PERCENT_ERROR = f"try_divide(100 * {_ERROR}, actual)"
_SEGMENT_ERROR = f"try_divide(100 * abs({_ERROR}), actual)"


def _aggregate(df: DataFrame, by: Sequence[str], **agg_exprs: str) -> DataFrame:
    return df.groupBy(*by).agg(
        *(expr(f"{sql} as {name}") for name, sql in agg_exprs.items())
    )


def error_metrics(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute absolute, squared and relative error metrics. Relative errors exclude rows where ``actual`` is 0."""
    return _aggregate(
        pairs,
        by,
        n="count(*)",
        mean_actual="avg(actual)",
        mae=f"avg(abs({_ERROR}))",
        mae_std=f"stddev_samp(abs({_ERROR}))",
        mse=f"avg({_ERROR} * {_ERROR})",
        rmse=f"sqrt(avg({_ERROR} * {_ERROR}))",
        mae_percent=f"try_divide(100 * avg(abs({_ERROR})), avg(actual))",
        mse_percent=f"try_divide(100 * avg({_ERROR} * {_ERROR}), avg(actual))",
        mape=f"avg(abs({_RELATIVE_ERROR}))",
        mape_std=f"stddev_samp(abs({_RELATIVE_ERROR}))",
    )


def cv_summary(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean and standard deviation of the error metrics across cross-validation folds."""
    return _aggregate(
        error_metrics(pairs, [*by, "fold"]),
        by,
        folds="int(count(*))",
        mae="avg(mae)",
        mae_std="stddev_pop(mae)",
        rmse="sqrt(avg(mse))",
        rmse_std="stddev_pop(rmse)",
        mape="avg(mape)",
        mape_std="stddev_pop(mape)",
        mae_percent="try_divide(100 * avg(mae), sum(mean_actual * n) / sum(n))",
    )


def benchmark_models(
    pairs: DataFrame, goal_percent: float = ERROR_GOAL_PERCENT
) -> DataFrame:
    """Rank each target's runs by MAE, using only the quotes scored by every run so the results are comparable."""
    pairs = checkpoint(
        pairs.select("target_variable", "run_id", "id_case", "actual", "prediction")
    )
    common_pairs = filter_complete_groups(
        pairs,
        ["target_variable", "id_case"],
        "run_id",
        pairs.select("target_variable", "run_id"),
    )
    return error_metrics(common_pairs, ["target_variable", "run_id"]).select(
        "target_variable",
        "run_id",
        "n",
        "mae",
        "mae_percent",
        coalesce(col("mae_percent") <= goal_percent, lit(False)).alias("meets_goal"),
        row_number()
        .over(Window.partitionBy("target_variable").orderBy("mae", "run_id"))
        .alias("place"),
    )


def _pivot_measures(
    quantiles: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return _aggregate(
        quantiles,
        keys,
        **{name: f"max(if(measure = '{name}', quantile, null))" for name in measures},
    )


def error_quantiles(
    pairs: DataFrame, by: Sequence[str], levels: Sequence[int] = ERROR_LEVELS
) -> DataFrame:
    """Compute exact quantiles of the signed and absolute error, in currency and as a percentage of the actual price."""
    measures = {
        "error": expr(_ERROR),
        "abs_error": expr(f"abs({_ERROR})"),
        "relative_error": expr(_PERCENT_ERROR),
        "abs_relative_error": expr(f"abs({_PERCENT_ERROR})"),
    }
    values = unpivot_non_null(
        checkpoint(pairs.select(*by, "actual", "prediction")),
        by,
        measures,
        "measure",
        "value",
    )
    return _pivot_measures(
        selected_quantiles(values, [*by, "measure"], levels),
        [*by, "level"],
        list(measures),
    )


def approx_error_quantiles(
    pairs: DataFrame,
    by: Sequence[str],
    levels: Sequence[int] = ERROR_LEVELS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate quantiles of the signed and absolute error, with a rank error of about ``1 / accuracy``."""
    probabilities = ", ".join(f"{level / 100}D" for level in levels)
    quantile_arrays = _aggregate(
        pairs,
        by,
        n="count(*)",
        error=f"sort_array(percentile_approx({_ERROR}, array({probabilities}), {accuracy}))",
        abs_error=f"sort_array(percentile_approx(abs({_ERROR}), array({probabilities}), {accuracy}))",
    ).withColumn("level", lit(sorted(levels)))
    exploded = quantile_arrays.select(
        *by, "n", inline(arrays_zip("level", "error", "abs_error"))
    )
    return exploded.select(*by, "level", "n", "error", "abs_error")


def qq_table(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a Q-Q table of actual versus predicted prices. Larger groups get finer quantile steps."""
    measures = {"actual_quantile": "actual", "predicted_quantile": "prediction"}
    values = unpivot_non_null(pairs, by, measures, "measure", "value")
    quantiles = exact_quantiles(values, "value", [*by, "measure"], scale=1000)
    downsampled = quantiles.where("level % least(greatest(100000 div n, 1), 1000) = 0")
    return _pivot_measures(
        downsampled.withColumnRenamed("level", "permille"),
        [*by, "permille"],
        list(measures),
    )


def error_histogram(pairs: DataFrame, by: Sequence[str], bins: int = 40) -> DataFrame:
    """Count percentage errors in equal-width bins centred on zero, out to the larger magnitude of P10 and P90."""
    counts = cumulative_counts(pairs, expr(_PERCENT_ERROR), by)
    deciles = quantiles_from_counts(counts, by, [10, 90])
    widths = _aggregate(
        deciles, by, half_width="max(if(level = 10, abs(quantile), quantile))"
    ).where("half_width > 0")
    half_width = col("half_width")
    bin_index = when(
        F.abs("value") <= half_width,
        histogram_bin("value", -half_width, half_width, bins),
    )
    binned = counts.join(broadcast_if_small(widths), list(by)).withColumn(
        "bin", bin_index
    )
    histogram = fill_empty_bins(
        _aggregate(binned, [*by, "half_width", "bin"], n="sum(n)"),
        [*by, "half_width"],
        bins,
    )
    return histogram.selectExpr(*by, "bin", "half_width", "n", "n / total as share")


def largest_errors(
    pairs: DataFrame, by: Sequence[str], key: str, k: int = 10
) -> DataFrame:
    """Return each model's top ``k`` rows by absolute ``error``, ranked in ``place``. Ties go to the lower key."""
    return top_k_per_group(
        pairs.withColumn("error", expr(_ERROR)), by, [F.abs("error").desc(), key], k
    )


def calibration_numeric(
    pairs: DataFrame, by: Sequence[str], features: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute the mean actual price, prediction and percentage error per quantile bin of each numeric feature.

    Rows are aggregated once per feature value, and both the bin edges and the means are derived from that result.
    Constant features and rows where ``actual`` is 0 are excluded.
    """
    keys = [*by, "feature"]
    values = unpivot_features(
        pairs.where("actual != 0"), features, "double", [*by, "actual", "prediction"]
    )
    measures = {
        "actual": "actual",
        "prediction": "prediction",
        "error": expr(_SEGMENT_ERROR),
    }
    sums = cumulative_counts(values, "value", keys, **measures)
    edges = quantile_edges(sums, keys, bins).where("size(edges) > 0")
    binned = sums.join(broadcast_if_small(edges), keys).withColumn(
        "bin", count_edges_below("value", "edges")
    )
    return _aggregate(
        binned,
        [*keys, "bin"],
        n="sum(n)",
        min_value="min(value)",
        max_value="max(value)",
        mean_actual="sum(actual) / sum(n)",
        mean_prediction="sum(prediction) / sum(n)",
        mean_error="sum(error) / sum(n)",
    ).withColumn("bin", row_number().over(Window.partitionBy(*keys).orderBy("bin")) - 1)


def calibration_by_price(
    pairs: DataFrame, by: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute the ``calibration_numeric`` metrics per quantile bin of the actual price."""
    return calibration_numeric(
        pairs.withColumn("price", col("actual")), by, ["price"], bins
    )


def calibration_category(
    pairs: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute the mean actual price, prediction and percentage error per ``segment`` (categorical feature value)."""
    values = unpivot_features(
        pairs.where("actual != 0"), features, "string", [*by, "actual", "prediction"]
    )
    return _aggregate(
        values.withColumnRenamed("value", "segment"),
        [*by, "feature", "segment"],
        n="count(*)",
        mean_actual="avg(actual)",
        mean_prediction="avg(prediction)",
        mean_error=f"avg({_SEGMENT_ERROR})",
    )


def worst_segments(segments: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Return each feature's top ``k`` segments by mean error, with their ``contribution`` to the model's mean error."""
    keys = [*by, "feature"]
    segments = checkpoint(segments)
    top_segments = top_k_per_group(segments, keys, [desc("mean_error"), "segment"], k)
    top_segments = top_segments.join(_aggregate(segments, keys, total="sum(n)"), keys)
    return top_segments.withColumn("contribution", expr("mean_error * n / total")).drop(
        "total"
    )
