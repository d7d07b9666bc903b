"""Helpers for column names and literals."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import DataType

ColumnLike = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. Price column names include product names with brackets, dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(source: ColumnLike) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return col(quoted(source)) if isinstance(source, str) else source


def to_sql_double(value: float) -> str:
    """Format a number as a SQL double literal.

    Expressions with one term per insurer or rule are built as SQL strings, which take a single JVM call, whereas the
    Column API needs several calls per operator.
    """
    return f"{float(value)!r}D"


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a literal from nested lists and dictionaries. It is constant-folded during query planning."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Append ``__2``, ``__3``, etc. to names that collide with an earlier name, ignoring case.

    Spark column names are case-insensitive, but headers and categories may differ only by case.
    """
    seen: set[str] = set()
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}__{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
