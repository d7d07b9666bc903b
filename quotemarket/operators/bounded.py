"""Size checks that guard broadcasts, collects and repartitioning."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from quotemarket.functions.columns import quoted
from quotemarket.sources.workspace import checkpoint

BROADCAST_BYTES = 16 * 2**20
MAX_SETTINGS_ROWS = 100_000

_BYTES_PER_CORE = 4 * 2**20
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DatetimeType)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes.

    The estimate is based on file sizes and assumes that filters and aggregations keep all rows.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    df: DataFrame, rows: int | None = None, size: int | None = None
) -> DataFrame:
    """Mark the lookup side of a join for broadcast if it is small, or for a shuffle otherwise.

    A known upper bound on ``size`` in bytes, or on ``rows`` if all columns are fixed-width, overrides the optimizer's
    estimate. If the bound or estimate exceeds the broadcast limit, the DataFrame is checkpointed and measured.
    """
    if rows is not None and not _variable_widths(df):
        size = rows * _fixed_bytes(df)
    return (
        broadcast(df)
        if (estimated_bytes(df) if size is None else size) <= BROADCAST_BYTES
        else checkpoint_join_side(df)
    )


def checkpoint_join_side(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and broadcast it if its measured size is within the limit.

    A large side is reshuffled, which lets adaptive query execution split a skewed key on the other side.
    """
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if fits_broadcast_limit(checkpointed_df)
        else checkpointed_df.hint("merge")
    )


def fits_broadcast_limit(df: DataFrame) -> bool:
    """Return whether the measured size of all rows is within the broadcast limit."""
    row_bytes_sql = " + ".join([f"{_fixed_bytes(df)}L", *_variable_widths(df)])
    return (
        df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]
        <= BROADCAST_BYTES
    )


def _fixed_bytes(df: DataFrame) -> int:
    return 8 * (len(df.columns) + 1)


def _variable_widths(df: DataFrame) -> list[str]:
    """Return a SQL expression for the approximate byte length of each variable-width column."""
    names = (
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    return [f"coalesce(octet_length(string({quoted(name)})), 0)" for name in names]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to use them all. Larger inputs are unchanged.

    The shuffle only pays off before steps that are expensive per row.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * _BYTES_PER_CORE
        else df
    )


def collect_settings(
    df: DataFrame, description: str, limit: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """Collect rows needed to build a query, such as its column names.

    Raise ``ValueError`` instead of truncating if there are more than ``limit`` rows.
    """
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}")
    return rows
