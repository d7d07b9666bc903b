"""Column functions for null handling, ratios, binning and deterministic random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    shiftrightunsigned,
    signum,
    size,
    try_divide,
    when,
    xxhash64,
)

from quotemarket.functions.columns import ColumnLike, column, quoted, to_sql_double

_MANTISSA_BITS = 53


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return nanvl(column(value), lit(None))


def ratio(
    numerator: ColumnLike, denominator: ColumnLike, decimals: int | None = None
) -> Column:
    """Divide two columns, returning null for a zero denominator. Round half to even if ``decimals`` is given."""
    quotient = try_divide(column(numerator), column(denominator))
    return quotient if decimals is None else bround(quotient, decimals)


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return ratio(100 * column(part), total)


def deterministic_uniform(seed: str, *keys: ColumnLike) -> Column:
    """Return a uniform pseudorandom number in [0, 1) that depends only on the seed and keys.

    Unlike ``rand``, the result is stable across row order, partitioning and task retries. Different seeds give
    independent draws.
    """
    hash_value = xxhash64(lit(seed), *map(column, keys))
    return shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def magnitude_bin(value: ColumnLike) -> Column:
    """Return a non-decreasing, log-scale bin index. Values in a bin differ by at most one part in 4,096."""
    value = column(value)
    # The offset keeps the logarithm of the smallest double positive.
    return when(value == 0, 0).otherwise(
        signum(value) * floor((ln(F.abs(value)) + 750) * 4096)
    )


def band_index(col_name: str, lower_bounds: Sequence[float]) -> Column:
    """Count the bounds less than or equal to the column's value. Return -1 for null."""
    count_sql = " + ".join(
        f"int({quoted(col_name)} >= {to_sql_double(bound)})" for bound in lower_bounds
    )
    return expr(f"coalesce({count_sql}, -1)")


def _clipped_bin(value: Column, raw_index: Column, num_bins: int) -> Column:
    """Clamp a bin index. A zero-width range gives a null index, which ``greatest`` skips, resulting in bin 0."""
    return when(
        value.isNotNull(),
        least(greatest(raw_index, lit(0)), lit(num_bins - 1)).cast("int"),
    )


def histogram_bin(
    value: ColumnLike,
    low: ColumnLike,
    high: ColumnLike,
    num_bins: int,
    tolerance: float = 0.0,
) -> Column:
    """Return the zero-based index among equal-width, left-closed bins. The last bin also includes ``high``.

    A value up to ``tolerance`` below an edge is treated as equal to that edge.
    """
    value = column(value)
    low = column(low)
    high = column(high)
    return _clipped_bin(
        value,
        floor(try_divide(value - low + tolerance, high - low) * num_bins),
        num_bins,
    )


def right_closed_bin(
    value: ColumnLike, low: ColumnLike, high: ColumnLike, num_bins: int
) -> Column:
    """Return the zero-based index among equal-width, right-closed bins. The first bin also includes ``low``."""
    value, low, high = (column(arg).cast("double") for arg in (value, low, high))
    return _clipped_bin(
        value, ceil(try_divide((value - low) * num_bins, high - low)) - 1, num_bins
    )


def count_edges_below(value: ColumnLike, edges: ColumnLike) -> Column:
    """Count the elements of the ``edges`` array strictly less than the value. Return null for a null value."""
    value = column(value)
    return when(
        value.isNotNull(), size(F.filter(column(edges), lambda edge: edge < value))
    )
