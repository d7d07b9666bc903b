"""Row numbering, running totals, top-k and deduplication for groups of any size.

A regular window sends an entire group to one task. Row numbers and running totals use sorted range partitions
instead, so a group can span many tasks and only per-partition totals are exchanged between them.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import IntegralType

from quotemarket.functions.columns import ColumnLike, column, nested_literal, quoted
from quotemarket.operators.bounded import broadcast_if_small, fits_broadcast_limit
from quotemarket.sources.workspace import checkpoint, compact_checkpoint

DUPLICATES_PER_TASK = 100_000

_SLICE, _REPEATED = "_slice", "_repeated"
# Integer keys are bucketed into ranges of 2 ** _RANGE_BITS values.
_RANGE_BITS = 12


def _range_partition(
    df: DataFrame, sort_cols: Sequence[Column], **extra: Column
) -> DataFrame:
    """Range-partition and sort the rows, then checkpoint them because Spark resamples the bounds on every run."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint(sorted_df.withColumns({_SLICE: spark_partition_id(), **extra}))


def with_row_ids(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str = "row_id"
) -> DataFrame:
    """Add consecutive zero-based row IDs. ``order_by`` should uniquely identify each row."""
    partitioned = _range_partition(
        df, [column(key) for key in order_by], _position=monotonically_increasing_id()
    )
    offsets, preceding_rows = [], 0
    for index, row_count, min_id in sorted(
        partitioned.groupBy(_SLICE).agg(count("*"), F.min("_position")).collect()
    ):
        offsets += [preceding_rows - min_id] * (index + 1 - len(offsets))
        preceding_rows += row_count
    row_id = col("_position") + nested_literal(offsets, "array<bigint>")[col(_SLICE)]
    return partitioned.withColumn(name, row_id).drop(_SLICE, "_position")


def with_key_ranks(df: DataFrame, key: str, name: str = "row_id") -> DataFrame:
    """Add the same IDs as ``with_row_ids`` for one key. Integer keys avoid checkpointing the full, possibly wide, rows.

    Integer keys are bucketed into fixed ranges, and each range's offset is computed from the key column alone.
    """
    if not isinstance(df.schema[key].dataType, IntegralType):
        return with_row_ids(df, [key], name)
    bucketed = df.withColumn(
        "_range", coalesce(shiftright(column(key), _RANGE_BITS), lit(-(2**63)))
    )
    bucket_counts = with_running_totals(
        bucketed.groupBy("_range").count(), [], ["_range"], ["count"]
    )
    offsets = broadcast_if_small(
        bucket_counts.selectExpr("_range", "count_running - count as _start")
    )
    row_id = (
        col("_start")
        + row_number().over(Window.partitionBy("_range").orderBy(column(key)))
        - 1
    )
    return (
        bucketed.join(offsets, "_range")
        .withColumn(name, row_id)
        .drop("_range", "_start")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    weights: Sequence[str],
) -> DataFrame:
    """Add the per-group running sum and total of each weight column.

    The new columns are ``<weight>_running`` and ``<weight>_total``. ``order_by`` should be unique within a group,
    so aggregate ties first. The result is read from a checkpoint and is cheap to reuse.
    """
    group_cols = [*map(quoted, keys), "_whole"]
    sort_cols = [column(key) for key in order_by]
    partitioned = _range_partition(
        df, [*map(column, keys), *sort_cols], _whole=lit(True)
    )
    num_partitions = partitioned.rdd.getNumPartitions()

    window = Window.partitionBy(_SLICE, *group_cols).orderBy(*sort_cols)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{weight}_{kind}": F.sum(weight).over(frame)
        for weight in weights
        for kind, frame in frames.items()
    }
    if num_partitions == 1:
        # Adaptive execution produced a single partition. An explicit coalesce lets the window skip its shuffle.
        return (
            partitioned.coalesce(num_partitions)
            .withColumns(sums)
            .drop(_SLICE, "_whole")
        )

    local_sums = partitioned.repartitionById(
        max(num_partitions, 1), _SLICE
    ).withColumns(sums)
    offsets = broadcast_if_small(
        _cross_partition_sums(partitioned, group_cols, weights), rows=2 * num_partitions
    )
    join_condition = expr(
        " and ".join(f"own.{key} <=> carried.{key}" for key in [_SLICE, *group_cols])
    )
    return (
        local_sums.alias("own")
        .join(offsets.alias("carried"), join_condition, "left")
        .selectExpr(
            *(f"own.{quoted(name)} as {quoted(name)}" for name in df.columns),
            *(f"own.{name} + coalesce(carried.{name}, 0) as {name}" for name in sums),
        )
    )


def _cross_partition_sums(
    partitioned: DataFrame, group_cols: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Sum each group's weights over the preceding partitions and over all other partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    subtotals = partitioned.groupBy(*group_cols, _SLICE).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        *group_cols,
        _SLICE,
        count("*").over(full_frame).alias("_slices"),
        *(
            F.sum(weight).over(preceding_frame).alias(f"{weight}_running")
            for weight in weights
        ),
        *(
            (F.sum(weight).over(full_frame) - col(weight)).alias(f"{weight}_total")
            for weight in weights
        ),
    ).where("_slices > 1")


def with_group_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], name: str
) -> DataFrame:
    """Add a zero-based row number within each group."""
    counted = with_running_totals(
        df.withColumn("_row", lit(1)), keys, order_by, ["_row"]
    )
    return counted.select(
        *map(column, df.columns), (col("_row_running") - 1).alias(name)
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group with their one-based rank.

    For ``k`` up to 1,000 Spark applies the limit in every task before the shuffle, so group size doesn't matter.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(*map(column, order_by))
    return df.withColumn(name, row_number().over(window)).where(col(name) <= k)


def rank_top_k(df: DataFrame, order_by: Sequence[ColumnLike], k: int) -> DataFrame:
    """Eagerly compute the top ``k`` rows of a small report (e.g. on features), with a one-based rank in ``place``."""
    top_k = df.orderBy(*map(column, order_by)).limit(k).toArrow()
    return df.sparkSession.createDataFrame(
        top_k.append_column("place", pa.array(range(1, len(top_k) + 1), pa.int32()))
    )


def dedupe(
    df: DataFrame, keys: Sequence[str], order_by: str, keep: str = "first"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest (``keep="first"``) or highest (``"last"``) ``order_by``."""
    agg_func = {"first": min_by, "last": max_by}[keep]
    payload = struct(*(column(name) for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*map(column, keys)).agg(
        agg_func(payload, column(order_by)).alias("_kept")
    )
    return deduplicated.select(*map(column, keys), "_kept.*")


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicates, assuming rows with the same key are identical. Cheaper than ``distinct`` on wide rows."""
    return top_k_per_group(df, [key], [key], 1, "_copy").drop("_copy")


def deduplicate_to_parquet(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``drop_copies`` and materialize the rows as Parquet in the shared directory.

    Shuffling wide rows takes many times more disk space than storing them as Parquet. If the duplicate keys can be
    broadcast, only the rows with those keys are shuffled.
    """
    checkpointed = compact_checkpoint(df)
    key_counts = checkpointed.groupBy(column(key).alias(_REPEATED)).count()
    duplicate_keys = checkpoint(key_counts.where("count > 1").drop("count"))
    if duplicate_keys.isEmpty():
        return checkpointed
    if not fits_broadcast_limit(duplicate_keys):
        return compact_checkpoint(drop_copies(checkpointed, key))
    join_duplicates = partial(
        checkpointed.join,
        broadcast(duplicate_keys),
        column(key).eqNullSafe(col(_REPEATED)),
    )
    return join_duplicates("left_anti").union(
        compact_checkpoint(drop_copies(join_duplicates("left_semi"), key))
    )


def number_duplicates(
    df: DataFrame, name: str = "copy_no", per_task: int = DUPLICATES_PER_TASK
) -> DataFrame:
    """Add a zero-based index within each set of identical rows to make them unique.

    Duplicates are counted before the shuffle and exploded after it; very large sets are exploded across many tasks.
    """
    columns = [quoted(col_name) for col_name in df.columns]
    chunks = df.groupBy(*columns).agg(count("*").alias("_copies"))
    chunks = chunks.withColumn(
        "_start", expr(f"explode(sequence(0L, _copies - 1, {per_task}L))")
    )
    overflow_chunks = chunks.where("_start > 0").repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    duplicate_index = expr(
        f"explode(sequence(_start, least(_start + {per_task}, _copies) - 1))"
    )
    return (
        chunks.where("_start = 0")
        .unionByName(overflow_chunks)
        .select(*columns, duplicate_index.alias(name))
    )
