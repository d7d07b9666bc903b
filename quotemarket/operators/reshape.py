"""Reshaping operators that expand each row into a fixed number of rows, without a join or a second scan."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from quotemarket.functions.columns import ColumnLike, column, quoted


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Force Spark to evaluate the columns here and start a new generated method, leaving the data unchanged.

    Spark compiles a chain of projections into a single method. The JVM does not JIT-compile methods over 8,000 bytes,
    which makes a long calculation about five times slower. A single-row ``unpivot`` splits the chain at no cost.
    """
    return df.unpivot("*", lit(0).alias("_break"), "_break_name", "_break_value").drop(
        "_break_name", "_break_value"
    )


def fan_out(
    df: DataFrame,
    id_cols: Sequence[str],
    variants: Iterable[Mapping[str, Column | Any]],
) -> DataFrame:
    """Return one row per input row and variant. A variant maps new column names to expressions or literals.

    Uses ``unpivot`` because, with ``explode``, Spark's generated code would recompute ``id_cols`` for every variant.
    """
    variants = list(variants)
    exprs: dict[str, Column] = {}
    for index, variant in enumerate(variants):
        is_variant = F.expr(f"_variant = {index}")
        for name, value in variant.items():
            exprs[name] = (
                exprs[name].when(is_variant, value)
                if name in exprs
                else when(is_variant, value)
            )
    index_cols = [
        F.expr(f"{index} as _variant_{index}") for index in range(len(variants))
    ]
    expanded = df.unpivot("*", index_cols, "_variant_name", "_variant")
    return expanded.select(
        *map(quoted, id_cols), *(expr.alias(name) for name, expr in exprs.items())
    )


def unpivot_non_null(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Mapping[str, ColumnLike] | Sequence[str],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` into ``value_col``, dropping nulls. ``variable_col`` holds the column name or mapping key."""
    sources = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    values = [column(source).alias(name) for name, source in sources.items()]
    return df.unpivot(
        list(map(quoted, id_cols)), values, variable_col, value_col
    ).where(column(value_col).isNotNull())
