"""Column profiling and price outlier detection for quote tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
)
from pyspark.sql.types import NumericType

from quotemarket.functions.columns import ColumnLike, column, nested_literal, quoted
from quotemarket.functions.numbers import histogram_bin, percent, right_closed_bin
from quotemarket.market import PRICE_TOLERANCE
from quotemarket.operators.bounded import broadcast_if_small
from quotemarket.operators.quantiles import (
    cumulative_counts,
    exact_quantiles,
    quantiles_from_counts,
)
from quotemarket.operators.reshape import unpivot_non_null
from quotemarket.session import run_concurrently
from quotemarket.sources.files import union_snapshots
from quotemarket.sources.tables import create_small_dataframe

# Values within this distance of a histogram bin edge are treated as on the edge.
EDGE_TOLERANCE = 1e-9

_FIVE_NUMBER_SUMMARY = {
    "min_value": 0,
    "q25": 25,
    "q50": 50,
    "q75": 75,
    "max_value": 100,
}


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_features(
    df: DataFrame, features: Sequence[str], dtype: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast the features to ``dtype`` and unpivot them into ``feature`` and ``value`` rows, dropping nulls."""
    cast_df = df.selectExpr(
        *id_cols,
        *(f"{dtype}({quoted(feature)}) as {quoted(feature)}" for feature in features),
    )
    return unpivot_non_null(cast_df, id_cols, features, "feature", "value")


def describe_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, distinct count, mean, standard deviation and exact quartiles of numeric columns.

    The table is scanned once; all statistics are derived from value counts. Without ``by``, a column with no
    non-null values still gets a row.
    """
    keys = [*by, "feature"]
    counts = cumulative_counts(
        unpivot_features(df, features, "double", by), "value", keys
    )
    quartiles = quantiles_from_counts(
        counts, keys, list(_FIVE_NUMBER_SUMMARY.values())
    ).groupBy(*keys)
    quartiles = quartiles.agg(
        *(
            expr(f"max(if(level = {level}, quantile, null)) as {name}")
            for name, level in _FIVE_NUMBER_SUMMARY.items()
        )
    )
    # Center the moments on the median to avoid precision loss when values are far from zero.
    moments = counts.join(
        broadcast_if_small(quartiles, rows=None if by else len(features)), keys
    )
    moments = moments.groupBy(*keys, *_FIVE_NUMBER_SUMMARY).agg(
        expr("sum(n) as n"),
        expr("count(*) as distinct_values"),
        expr("sum(n * (value - q50)) as first_moment"),
        expr("sum(n * (value - q50) * (value - q50)) as second_moment"),
    )
    if not by:
        all_features = create_small_dataframe(
            df.sparkSession, [(feature,) for feature in features], "feature string"
        )
        moments = all_features.join(moments, "feature", "left").fillna(
            0, ["n", "distinct_values"]
        )
    return moments.selectExpr(
        *keys,
        "n",
        "distinct_values",
        "q50 + try_divide(first_moment, n) as mean",
        "sqrt(try_divide(second_moment - try_divide(first_moment * first_moment, n), n - 1)) as std",
        *_FIVE_NUMBER_SUMMARY,
    )


def value_distribution(
    df: DataFrame, features: Sequence[str], bins: int = 40, max_categories: int = 60
) -> DataFrame:
    """Return numeric histograms and category frequencies as rows of ``feature``, ``bucket``, ``n`` and ``percent``.

    Non-numeric columns with more than ``max_categories`` distinct values are excluded. A first pass finds the numeric
    ranges and prunes columns far above the cardinality limit, such as IDs, so their values are never shuffled.
    """
    spark = df.sparkSession
    numeric_cols = [feature for feature in numeric_columns(df) if feature in features]
    categorical_cols = [feature for feature in features if feature not in numeric_cols]
    min_max = [
        f"array(double(min({name})), double(max({name}))) as {name}"
        for name in map(quoted, numeric_cols)
    ]
    sketches = [
        f"approx_count_distinct({name}, 0.15) as {name}"
        for name in map(quoted, categorical_cols)
    ]
    # Sketches disable code generation for the entire aggregation, so compute min/max separately.
    stat_rows = run_concurrently(
        spark, (df.selectExpr(exprs).first for exprs in (min_max, sketches) if exprs)
    )
    stats = {name: stat for row in stat_rows for name, stat in row.asDict().items()}
    categorical_cols = [
        name for name in categorical_cols if stats[name] <= 20 * max_categories
    ]

    window = Window.partitionBy("feature")
    count_dfs = [
        create_small_dataframe(spark, [], "feature string, bucket string, n bigint")
    ]
    if numeric_cols:
        bounds = create_small_dataframe(
            spark,
            [(name, *stats[name]) for name in numeric_cols],
            "feature string, lo double, hi double",
        )
        values = unpivot_features(df, numeric_cols, "double").join(
            broadcast_if_small(bounds, rows=len(numeric_cols)), "feature"
        )
        counts = values.groupBy(
            "feature",
            histogram_bin("value", "lo", "hi", bins, EDGE_TOLERANCE).alias("bucket"),
        )
        count_dfs.append(
            counts.agg(count("*").alias("n")).withColumn(
                "bucket", col("bucket").cast("string")
            )
        )
    if categorical_cols:
        counts = unpivot_features(df, categorical_cols, "string").groupBy(
            "feature", col("value").alias("bucket")
        )
        counts = counts.agg(count("*").alias("n")).withColumn(
            "_categories", count("*").over(window)
        )
        count_dfs.append(
            counts.where(col("_categories") <= max_categories).drop("_categories")
        )
    return union_snapshots(count_dfs).withColumn(
        "percent", percent("n", F.sum("n").over(window))
    )


def fill_empty_bins(counts: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Add a row with ``n`` = 0 for each group's missing ``bin``, and a group ``total`` that includes null bins."""
    bin_counts_expr = (
        "map_from_entries(collect_list(if(bin is null, null, struct(bin, n))))"
    )
    histograms = counts.groupBy(*keys).agg(
        F.sum("n").alias("total"), expr(bin_counts_expr).alias("filled")
    )
    all_bins = histograms.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins.selectExpr(*keys, "bin", "coalesce(filled[bin], 0) as n", "total")


def skewness_report(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Compute the bias-corrected sample skewness of each price, both 'raw' and as the 'log' of its positive values."""
    summaries = []
    for target in targets:
        for transform, value in {
            "raw": quoted(target),
            "log": f"ln({quoted(target)})",
        }.items():
            population_skew = expr(
                f"if(min({value}) < max({value}), skewness({value}), 0D)"
            )
            summaries.append(
                struct(
                    lit(target),
                    lit(transform),
                    expr(f"count({value})"),
                    population_skew,
                )
            )
    stats = (
        df.agg(array(*summaries).alias("_all"))
        .select(inline("_all"))
        .toDF("target", "form", "n", "skew")
    )
    return stats.withColumn(
        "skew", expr("if(n >= 3, skew * sqrt(double(n) * (n - 1)) / (n - 2), null)")
    )


def equal_width_bins(
    df: DataFrame, values: Mapping[str, ColumnLike], bins: int
) -> DataFrame:
    """Add equal-width bin indexes over each input's full range. ``values`` maps output column names to inputs."""
    ranges = df.agg(
        *(
            array(F.min(column(value)), F.max(column(value)))
            for value in values.values()
        )
    ).first()
    return df.withColumns(
        {
            name: right_closed_bin(value, lit(low), lit(high), bins)
            for (name, value), (low, high) in zip(values.items(), ranges, strict=True)
        }
    )


def segment_outliers(
    df: DataFrame,
    flags: Mapping[str, str],
    segments: Mapping[str, ColumnLike],
    bins: int = 20,
    percentile: int = 85,
) -> DataFrame:
    """Flag prices at or above the given ``percentile`` of their bin in every segmentation.

    ``segments`` maps new bin columns to their inputs; ``flags`` maps new flag columns to price columns. All
    quantiles are computed together, and only one per segmentation, bin and price is collected to the driver.
    """
    binned = equal_width_bins(df, segments, bins)
    prices = unpivot_non_null(binned, list(segments), flags, "flag", "price")
    prices = unpivot_non_null(
        prices, ["flag", "price"], list(segments), "segment", "bin"
    )
    thresholds = {
        (flag, segment): [None] * bins for flag in flags for segment in segments
    }
    for row in exact_quantiles(
        prices, "price", ["flag", "segment", "bin"], [percentile]
    ).collect():
        thresholds[row["flag"], row["segment"]][row["bin"]] = (
            row["quantile"] - PRICE_TOLERANCE
        )

    def is_outlier(flag: str) -> Column:
        mask = lit(True)
        for segment in segments:
            mask &= (
                column(flags[flag])
                >= nested_literal(thresholds[flag, segment], "array<double>")[
                    col(segment)
                ]
            )
        return mask.eqNullSafe(True)

    return binned.withColumns({flag: is_outlier(flag) for flag in flags})


def approx_overview(
    df: DataFrame, region: Column, customer_col: str, price: Column
) -> DataFrame:
    """Compute exact counts, approximate distinct customers and approximate price quartiles per region.

    Sketches have a fixed size and are merged before the shuffle. The distinct count is typically within 1%, and
    quartiles have a rank error within 0.1%.
    """
    region_stats = df.groupBy(region).agg(
        count("*").alias("quotes"),
        count(price).alias("priced"),
        hll_sketch_estimate(hll_sketch_agg(customer_col, 14)).alias("customers"),
        percentile_approx(price, [0.25, 0.5, 0.75], 1000).alias("_quartiles"),
    )
    quartiles = {
        name: col("_quartiles")[index]
        for index, name in enumerate(("q25", "q50", "q75"))
    }
    return region_stats.withColumns(quartiles).drop("_quartiles")
