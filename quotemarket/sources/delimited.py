"""Parse delimited files ingested as one row per line, where each file has its own separator and header.

Only the headers are aggregated, one per file. Lines are parsed in their existing partitions, so one large file gets
the same parallelism as many small ones.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from quotemarket.operators.bounded import collect_settings, broadcast_if_small
from quotemarket.operators.reshape import add_codegen_barrier
from quotemarket.sources.files import SEPARATORS
from quotemarket.sources.workspace import checkpoint

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def _detect_separator(header: Column) -> Column:
    counts = [regexp_count(header, lit(sep)) for sep in SEPARATORS]
    return coalesce(
        *(
            when(count == greatest(*counts), sep)
            for sep, count in zip(SEPARATORS, counts)
        )
    )


def _fields(line: Column, separator: Column) -> Column:
    """Split a line into fields without unquoting them. Lines with no quotes use the much cheaper plain split."""

    def split_quoted_line(sep: str) -> Column:
        field_pattern = lit(f"({_QUOTED_FIELD_PATTERN}|[^{sep}]*){sep}")
        return regexp_extract_all(concat(line, lit(sep)), field_pattern, 1)

    quoted_fields = coalesce(
        *(when(separator == sep, split_quoted_line(sep)) for sep in SEPARATORS)
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, separator))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    value = when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)
    return when(value != "", value)


class DelimitedLines:
    """Parser for rows of ``file_name``, ``line_no`` and ``line_text``. A file's lowest-numbered line is its header."""

    def __init__(self, lines: DataFrame):
        self._lines = lines
        headers_df = lines.groupBy("file_name").agg(
            F.min("line_no").alias("header_no"),
            min_by("line_text", "line_no").alias("header"),
        )
        headers_df = headers_df.withColumn(
            "separator", _detect_separator(col("header"))
        )
        header_names = transform(
            _fields(col("header"), col("separator")), _unquote_field
        )
        self.layouts = checkpoint(
            headers_df.select(
                "file_name", "header_no", "separator", header_names.alias("names")
            )
        )

    def column_names(self) -> list[str]:
        """Return the sorted, distinct column names across all headers."""
        names_df = self.layouts.select(explode("names")).dropna().distinct()
        return sorted(
            row[0]
            for row in collect_settings(
                names_df, "column names in the files' headers", limit=10_000
            )
        )

    def read(self, columns: Mapping[str, str]) -> DataFrame:
        """Parse each non-empty line after the header into a row. ``columns`` maps output names to header names.

        For duplicate header names, the first occurrence is used. Missing and empty fields are null.
        """
        positions = array(
            *(
                array_position("names", name).cast("int") - 1
                for name in columns.values()
            )
        )
        layouts_df = self.layouts.select(
            "file_name", "header_no", "separator", positions.alias("positions")
        )
        lines_df = self._lines.where("line_text != ''").join(
            broadcast_if_small(layouts_df, rows=layouts_df.count()), "file_name"
        )
        lines_df = lines_df.where("line_no > header_no").withColumn(
            "fields", _fields(col("line_text"), col("separator"))
        )
        raw_df = lines_df.selectExpr(
            "file_name",
            "line_no",
            *(
                f"get(fields, positions[{index}]) as _{index}"
                for index in range(len(columns))
            ),
        )
        return add_codegen_barrier(raw_df).select(
            "file_name",
            "line_no",
            *(
                _unquote_field(col(f"_{index}")).alias(name)
                for index, name in enumerate(columns)
            ),
        )
