"""Strict date parsing, age calculations and recency bucketing."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    datediff,
    extract,
    floor,
    lit,
    make_dt_interval,
    regexp_substr,
    replace,
    trunc,
    try_subtract,
    when,
)

from quotemarket.functions.columns import ColumnLike, column

DAYS_PER_YEAR = 365.25


def parse_date(text: ColumnLike, separator: str) -> Column:
    """Strictly parse a year-month-day string with the given separator. Malformed or invalid dates become null."""
    text = column(text)
    sep_regex = re.escape(separator)
    is_well_formed = text.rlike(
        rf"\A(?!0000)\d{{4}}{sep_regex}\d{{2}}{sep_regex}\d{{2}}\z"
    )
    return when(
        is_well_formed, replace(text, lit(separator), lit("-")).try_cast("date")
    )


def normalise_date(
    text: ColumnLike, separator: str, pattern: str = "yyyy_MM_dd"
) -> Column:
    """Reformat a date string using ``pattern``. Invalid dates become null."""
    return date_format(parse_date(text, separator), pattern)


def year_from_text(text: ColumnLike) -> Column:
    """Extract the leading four-digit year from a date string, ignoring the rest."""
    return regexp_substr(column(text), lit(r"\A\d{4}")).cast("int")


def years_since(year: ColumnLike, as_of: date) -> Column:
    """Return the calendar years from ``year`` to the valuation date, truncated to an integer."""
    return try_subtract(lit(as_of.year), column(year)).try_cast("int")


def elapsed_years(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of full years between two dates, using the average year length."""
    return floor(datediff(column(end), column(start)) / DAYS_PER_YEAR).cast("int")


def elapsed_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Count 24-hour days between two timestamps, rounding down: an ``end`` one hour before ``start`` gives -1."""
    interval = column(end) - column(start)
    whole_days = extract(lit("DAY"), interval)
    return whole_days - (interval < make_dt_interval(whole_days)).cast("int")


def recency_label(date_col: ColumnLike, latest_date: Column) -> Column:
    """Return a date's recency bucket relative to ``latest_date``. Null dates are labelled 'older'."""
    date_col = column(date_col)
    month = trunc(date_col, "month")
    return (
        when(month == trunc(latest_date, "month"), "current_month")
        .when(month == trunc(add_months(latest_date, -1), "month"), "previous_month")
        .when(date_col >= add_months(latest_date, -4), "2_to_4_months_ago")
        .otherwise("older")
    )
