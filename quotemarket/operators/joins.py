"""Dimension lookups, range joins and other join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    signum,
    sort_array,
    struct,
    when,
)

from quotemarket.functions.columns import ColumnLike, column
from quotemarket.operators.bounded import estimated_bytes, broadcast_if_small
from quotemarket.operators.ordering import dedupe

# Range joins use logarithmic buckets about 6% wide. Magnitudes above about 1e13 are clamped to the outermost buckets.
_BUCKETS_PER_LOG_UNIT = 16
_LAST_BUCKET = 480


def enrich(
    df: DataFrame,
    dimension_df: DataFrame,
    join_key: ColumnLike,
    dimension_key: ColumnLike,
    columns: Sequence[ColumnLike],
    order_by: str,
    how: str = "left",
) -> DataFrame:
    """Join columns from a dimension without multiplying rows.

    The dimension is deduplicated by key, keeping the row with the lowest ``order_by``. ``how="inner"`` drops
    unmatched rows.
    """
    lookup_df = dimension_df.select(
        column(dimension_key).alias("_key"),
        column(order_by).alias("_order"),
        *map(column, columns),
    )
    deduplicated_df = broadcast_if_small(
        dedupe(lookup_df, ["_key"], "_order").drop("_order")
    )
    return df.join(deduplicated_df, column(join_key) == col("_key"), how).drop("_key")


def natural_left_join(df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Left join on all columns common to both DataFrames."""
    join_keys = [name for name in dimension_df.columns if name in df.columns]
    if not join_keys:
        raise ValueError("The tables have no column in common")
    return df.join(broadcast_if_small(dimension_df), join_keys, "left")


def semi_filter(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose join key exists in ``other_df``."""
    return df.join(
        broadcast_if_small(other_df.select(*on).distinct()), list(on), "left_semi"
    )


def cross_join_choices(
    df: DataFrame, choices_df: DataFrame, index_col: str
) -> DataFrame:
    """Cross join with ``choices_df``, whose ``index_col`` must be a contiguous zero-based index.

    Each row is exploded over the indices and equi-joined, so the choices are broadcast only if they are small.
    """
    num_choices = choices_df.count()
    exploded_df = df.withColumn(
        index_col, explode(sequence(lit(0), lit(max(num_choices - 1, 0))))
    )
    return exploded_df.join(
        broadcast_if_small(choices_df, rows=num_choices), index_col
    ).select(*map(column, df.columns + choices_df.columns))


def _counts_by_side(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    union_df = left_df.select(*on, lit(True).alias("_left")).unionByName(
        right_df.select(*on, lit(False).alias("_left"))
    )
    count_exprs = count_if("_left").alias("left_rows"), count_if(~col("_left")).alias(
        "right_rows"
    )
    return union_df.dropna(subset=list(on)).groupBy(*on).agg(*count_exprs)


def missing_keys(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the non-null keys found on only one side, with ``left_rows`` and ``right_rows`` counts (one is 0)."""
    return _counts_by_side(left_df, right_df, on).where(
        "left_rows = 0 or right_rows = 0"
    )


def value_overlap(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the non-null keys found on both sides, with ``left_rows`` and ``right_rows`` counts."""
    return _counts_by_side(left_df, right_df, on).where(
        "left_rows > 0 and right_rows > 0"
    )


def filter_complete_groups(
    df: DataFrame, group_cols: Sequence[str], member_col: str, required_df: DataFrame
) -> DataFrame:
    """Keep the rows of groups that contain every ``member_col`` value in ``required_df``.

    If ``required_df`` also has some of the group columns, each group needs only the members that match it on them.
    """
    scope_cols = [name for name in required_df.columns if name != member_col]
    expected_counts_df = required_df.groupBy(*scope_cols).agg(
        count_distinct(member_col).alias("_members")
    )
    actual_counts_df = (
        semi_filter(df, required_df, [*scope_cols, member_col])
        .groupBy(*group_cols)
        .agg(count_distinct(member_col).alias("_members"))
    )
    complete_groups_df = semi_filter(
        actual_counts_df, expected_counts_df, [*scope_cols, "_members"]
    )
    return df.join(
        complete_groups_df.select(*group_cols), list(group_cols), "left_semi"
    )


def _bucket(value: Column) -> Column:
    scaled = signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT
    return floor(least(greatest(scaled, lit(-_LAST_BUCKET)), lit(_LAST_BUCKET)))


def _explode_interval_buckets(intervals_df: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per interval and overlapping bucket, and an upper bound on the result's size in bytes."""
    bounds_df = intervals_df.selectExpr(
        "*",
        "coalesce(double(lo), double('-inf')) as _lo",
        "coalesce(double(hi), double('inf')) as _hi",
    )
    buckets = when(
        expr("_lo <= _hi"), sequence(_bucket(col("_lo")), _bucket(col("_hi")))
    )
    return bounds_df.withColumn("_bucket", explode(buckets)), estimated_bytes(
        intervals_df
    ) * (2 * _LAST_BUCKET + 1)


def _with_bucket(df: DataFrame, value: ColumnLike) -> DataFrame:
    numeric_value = column(value).cast("double")
    return df.withColumns({"_value": numeric_value, "_bucket": _bucket(numeric_value)})


def range_join(
    df: DataFrame,
    intervals_df: DataFrame,
    value: ColumnLike,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each row to every interval with matching ``on`` keys and ``lo <= value <= hi``.

    A null bound means unbounded, and a null value matches nothing. Overlapping intervals produce one row per match.
    This runs as an equi-join on the value's bucket, so each row is compared only with nearby intervals.
    """
    key_aliases = {key: f"_on_{key}" for key in [*on, "_bucket"]}
    exploded_df, max_bytes = _explode_interval_buckets(intervals_df)
    conditions = [
        column(left_key) == column(right_key)
        for left_key, right_key in key_aliases.items()
    ]
    conditions.append(expr("_value >= _lo and _value <= _hi"))
    joined_df = _with_bucket(df, value).join(
        broadcast_if_small(exploded_df.withColumnsRenamed(key_aliases), size=max_bytes),
        conditions,
        how,
    )
    return joined_df.drop("_value", "_bucket", "_lo", "_hi", *key_aliases.values())


def range_matches(
    df: DataFrame,
    intervals_df: DataFrame,
    value: ColumnLike,
    order_by: str,
    output_col: str,
) -> DataFrame:
    """Add the intervals containing each row's value as an array of structs sorted by ``order_by``.

    Unlike ``range_join``, this keeps every row exactly once. The array is empty or null if nothing matches.
    """
    fields = [
        order_by,
        *(field for field in intervals_df.columns if field != order_by),
        "_lo",
        "_hi",
    ]
    exploded_df, max_bytes = _explode_interval_buckets(intervals_df)
    candidates_df = exploded_df.groupBy("_bucket").agg(
        sort_array(collect_list(struct(*fields))).alias(output_col)
    )
    matches = F.filter(
        output_col,
        lambda interval: col("_value").between(interval["_lo"], interval["_hi"]),
    )
    joined_df = _with_bucket(df, value).join(
        broadcast_if_small(candidates_df, size=max_bytes), "_bucket", "left"
    )
    return joined_df.withColumn(output_col, matches).drop("_value", "_bucket")
