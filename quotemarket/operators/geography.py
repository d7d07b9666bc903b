"""The cleaned postal code dimension and lookups that enrich quotes with location data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from quotemarket.functions.columns import ColumnLike, column
from quotemarket.functions.numbers import ratio
from quotemarket.functions.text import clean_number, postal_prefix
from quotemarket.operators.bounded import broadcast_if_small
from quotemarket.operators.joins import enrich

_FOUR_DIGITS = r"\A\d{4}\z"
_FOUR_DIGIT_CODES = 10_000


def density() -> Column:
    """Return a postal area's population per square kilometre, rounded to three decimals."""
    return ratio("postal_code_population", "postal_code_area", decimals=3).alias(
        "density"
    )


def with_postal_area(
    df: DataFrame,
    postal_areas_df: DataFrame,
    code_col: str,
    columns: Sequence[ColumnLike],
    how: str = "left",
) -> DataFrame:
    """Join postal area columns on the exact postal code. Duplicate codes use the row with the lowest ``line_no``."""
    return enrich(
        df,
        postal_areas_df,
        column(code_col).cast("string"),
        "postal_code",
        columns,
        "line_no",
        how,
    )


def with_postal_prefixes(df: DataFrame, code_col: str = "postal_code") -> DataFrame:
    """Add the two- and three-digit postal code prefixes as coarser region features."""
    return df.withColumns(
        {f"{code_col}_{length}": postal_prefix(code_col, length) for length in (2, 3)}
    )


def _four_digit_areas(postal_areas_df: DataFrame) -> DataFrame:
    code = col("postal_code")
    return postal_areas_df.where(code.rlike(_FOUR_DIGITS)).withColumn(
        "postal_code", code.try_cast("int")
    )


def postal_dimension(postal_areas_df: DataFrame) -> DataFrame:
    """Build a dimension with one row per four-digit postal code.

    Coordinates come from the code's first line. Population and area come from the first line where both parse.
    """
    parsed_df = _four_digit_areas(postal_areas_df).withColumns(
        {
            "population": clean_number("population_text", [","], whole=True),
            "area": clean_number("area_text", ["km²"]),
        }
    )
    valid_line_no = when(
        col("population").isNotNull() & col("area").isNotNull(), col("line_no")
    )
    deduplicated_df = parsed_df.groupBy("postal_code").agg(
        min_by(struct("latitude", "longitude"), "line_no").alias("place"),
        min_by(struct("population", "area"), valid_line_no).alias("census"),
    )
    return deduplicated_df.select("postal_code", "place.*", "census.*")


def coverage_gaps(
    quotes_df: DataFrame, postal_areas_df: DataFrame, delivery_col: str
) -> DataFrame:
    """For each delivery, find known four-digit postal codes with no quotes and quoted codes that are unknown.

    The arrays being compared contain only known codes, so they have at most 10,000 elements.
    """
    known_df = (
        _four_digit_areas(postal_areas_df)
        .select("postal_code", lit(True).alias("known"))
        .distinct()
    )
    crawled_df = quotes_df.groupBy(delivery_col, "postal_code").agg(
        count("*").alias("quotes")
    )
    crawled_df = crawled_df.join(
        broadcast_if_small(known_df, rows=_FOUR_DIGIT_CODES), "postal_code", "left"
    )

    unknown_df = crawled_df.where("known is null and postal_code is not null")
    coverage_df = crawled_df.groupBy(delivery_col).agg(
        expr("collect_set(if(known, postal_code, null)) as codes")
    )
    coverage_df = coverage_df.withColumn(
        "left_out",
        array_except(known_df.agg(collect_set("postal_code")).scalar(), "codes"),
    )
    return unknown_df.selectExpr(
        delivery_col, "postal_code", "'unknown' as gap", "quotes"
    ).unionByName(
        coverage_df.selectExpr(
            delivery_col,
            "explode(left_out) as postal_code",
            "'not_crawled' as gap",
            "0L as quotes",
        )
    )
