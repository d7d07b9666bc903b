"""Exact quantiles for groups of any size, with linear interpolation.

Spark's ``percentile`` collects all of a group's distinct values in one task. These operators compute value counts
first, sort them across the cluster and select the two values around each target rank. Levels are integers out of
``scale``, which avoids rounding errors in ranks, so a bin edge that falls on a data value equals it exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, sort_array, struct

from quotemarket.functions.columns import ColumnLike, column, nested_literal
from quotemarket.functions.numbers import count_edges_below, magnitude_bin
from quotemarket.operators.bounded import broadcast_if_small
from quotemarket.operators.ordering import with_running_totals
from quotemarket.sources.workspace import checkpoint


def cumulative_counts(
    df: DataFrame, value: ColumnLike, keys: Sequence[str] = (), **sums: ColumnLike
) -> DataFrame:
    """Return each group's distinct non-null values with their count ``n``, running count and group total.

    Keyword arguments specify additional columns to sum per value.
    """
    grouped = df.where(column(value).isNotNull()).groupBy(
        *keys, column(value).cast("double").alias("value")
    )
    counts = grouped.agg(
        count("*").alias("n"),
        *(F.sum(column(expr)).alias(name) for name, expr in sums.items()),
    )
    return with_running_totals(counts, keys, ["value"], ["n"])


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    levels: Sequence[int] | None = None,
    scale: int = 100,
) -> DataFrame:
    """Return rows of ``keys``, ``level``, ``quantile`` and group size ``n``. ``levels`` defaults to 0..scale."""
    # Level L lies at position L * (n_total - 1) / scale and is interpolated from values less than one position away.
    level_ranges = counts.selectExpr(
        *keys,
        "value",
        "n_total",
        f"if(n_running = n, 0, (n_running - n - 1) * {scale} div (n_total - 1) + 1) as first_level",
        f"if(n_running = n_total, {scale}, (n_running * {scale} - 1) div (n_total - 1)) as last_level",
    )
    level_expr = F.expr(
        "explode(if(first_level <= last_level, sequence(int(first_level), int(last_level)), null))"
    )
    neighbors = level_ranges.select(
        *keys, "value", "n_total", level_expr.alias("level")
    )
    if levels is not None:
        neighbors = neighbors.where(col("level").isin(*levels))
    bounds = neighbors.groupBy(*keys, "level").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.max("n_total").alias("n"),
    )
    interpolated = f"if(low = high, low, low + (high - low) * (level * (n - 1) % {scale} / {scale}))"
    return bounds.selectExpr(*keys, "level", f"{interpolated} as quantile", "n")


def exact_quantiles(
    df: DataFrame,
    value: ColumnLike,
    keys: Sequence[str] = (),
    levels: Sequence[int] | None = None,
    scale: int = 100,
) -> DataFrame:
    """Compute each group's quantiles at ``levels`` out of ``scale``. Nulls are ignored and all-null groups omitted."""
    return quantiles_from_counts(
        cumulative_counts(df, value, keys), keys, levels, scale
    )


def selected_quantiles(
    df: DataFrame, keys: Sequence[str], levels: Sequence[int], scale: int = 100
) -> DataFrame:
    """Compute ``exact_quantiles`` of the double column ``value`` in two passes, for few levels and high cardinality.

    A fine-grained histogram identifies the bins containing the target ranks. Only the values in those bins are sorted;
    every other bin is collapsed to a single value with its count.
    """
    binned = df.where("value is not null").withColumn(
        "bin", struct(*keys, magnitude_bin("value").alias("number"))
    )
    bins = binned.groupBy(*keys, "bin").agg(
        F.min("value").alias("value"), count("*").alias("n")
    )
    window = Window.partitionBy(*keys)
    bins = bins.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("value")),
            "total": F.sum("n").over(window),
        }
    )
    rank_in_bin = (
        f"level * (total - 1) between (reached - n - 1) * {scale} and reached * {scale}"
    )
    is_target_bin = F.expr(
        f"exists(array({', '.join(map(str, levels))}), level -> {rank_in_bin})"
    )
    bins = checkpoint(bins.withColumn("wanted", is_target_bin))

    candidates = binned.join(
        broadcast_if_small(bins.where("wanted").select("bin")), "bin", "left_semi"
    )
    counts = candidates.groupBy(*keys, "value").agg(count("*").alias("n"))
    counts = counts.union(bins.where("not wanted").select(*keys, "value", "n"))
    return quantiles_from_counts(
        with_running_totals(counts, keys, ["value"], ["n"]), keys, levels, scale
    )


def flag_above_quantile(
    df: DataFrame, value: str, percentile: int, name: str
) -> DataFrame:
    """Flag rows whose value is strictly above the given percentile of the column."""
    threshold_row = exact_quantiles(df, value, levels=[percentile]).first()
    return df.withColumn(
        name, column(value) > lit(threshold_row["quantile"] if threshold_row else None)
    )


def quantile_edges(counts: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Return the upper ``edges`` of each group's quantile bins, deduplicated and sorted ascending."""
    edges = sort_array(collect_set("quantile"))
    return (
        quantiles_from_counts(counts, keys, scale=bins)
        .groupBy(*keys)
        .agg(F.slice(edges, 2, bins).alias("edges"))
    )


def quantile_bins(df: DataFrame, value: str, bins: int, name: str = "bin") -> DataFrame:
    """Add each row's zero-based quantile bin.

    Bins are right-closed, and the first also includes the minimum. Equal values always share a bin, so many ties
    result in fewer bins.
    """
    edges = quantile_edges(cumulative_counts(df, value), (), bins).first()["edges"]
    return df.withColumn(
        name, count_edges_below(value, nested_literal(edges, "array<double>"))
    )
