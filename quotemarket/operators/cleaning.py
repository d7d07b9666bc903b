"""Align source deliveries to a common schema and filter out invalid rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, log

from quotemarket.functions.columns import ColumnLike, column, deduplicate_column_names
from quotemarket.functions.dates import recency_label
from quotemarket.functions.text import recode, yes_no_flag
from quotemarket.operators.reshape import fan_out

# Suffixes that identify price columns.
TARGET_SUFFIXES = ("_price", "-price")

# Replacements for characters that ML libraries reject in column names.
UNSAFE_CHARACTERS = str.maketrans("[]</", "(){&")


def target_columns(
    names: Iterable[str], suffixes: Sequence[str] = TARGET_SUFFIXES
) -> list[str]:
    """Return the names of the price columns, identified by suffix."""
    return [name for name in names if name.endswith(tuple(suffixes))]


def safe_name(name: str) -> str:
    """Replace the characters that ML libraries reject in a column name."""
    return name.translate(UNSAFE_CHARACTERS)


def sanitize_names(df: DataFrame) -> DataFrame:
    """Sanitize all column names, numbering any that would collide."""
    return df.toDF(*deduplicate_column_names(map(safe_name, df.columns)))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Drop columns with duplicate names, keeping the first occurrence."""
    names = df.columns
    unique_cols = [
        col(f"_{index}").alias(name)
        for index, name in enumerate(names)
        if name not in names[:index]
    ]
    return df.toDF(*(f"_{index}" for index in range(len(names)))).select(*unique_cols)


def coerce_types(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {name: column(name).try_cast(dtype) for name, dtype in dtypes.items()}
    )


def filter_rows(df: DataFrame, conditions: Iterable[Column]) -> DataFrame:
    """Keep the rows that satisfy every condition. A null result counts as false."""
    return df.where(reduce(and_, conditions, lit(True)))


def align_schema(
    df: DataFrame,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    require: Mapping[str, str] | None = None,
) -> DataFrame:
    """Migrate a DataFrame from an older schema to the current one.

    ``drop`` and ``rename`` ignore missing columns. If both the old and the new name exist, the old column fills nulls
    in the new one. Rows with a null in a ``require`` column are dropped, and the column is cast to the given type.
    """
    applicable_renames = {
        old: new for old, new in (rename or {}).items() if old in df.columns
    }
    conflicting_renames = {
        old: new for old, new in applicable_renames.items() if new in df.columns
    }
    df = df.withColumns(
        {
            new: coalesce(column(new), column(old))
            for old, new in conflicting_renames.items()
        }
    )
    df = df.drop(*drop, *conflicting_renames).withColumnsRenamed(applicable_renames)
    return (
        coerce_types(
            filter_rows(df, [column(name).isNotNull() for name in require]), require
        )
        if require
        else df
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, Column | Any]) -> DataFrame:
    """Fill nulls with default values, adding any columns that are missing."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: (
                coalesce(column(name), lit(default))
                if name in existing_cols
                else lit(default)
            )
            for name, default in defaults.items()
        }
    )


def fill_default_date(
    df: DataFrame, name: str, as_of: date, date_format: str = "%Y.%m.%d"
) -> DataFrame:
    """Fill missing values in a date string column with the valuation date."""
    return fill_defaults(df, {name: as_of.strftime(date_format)})


def recode_values(
    df: DataFrame, replacements: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace source-specific values using a mapping per column. Unmapped values are unchanged."""
    return df.withColumns(
        {name: recode(name, mapping) for name, mapping in replacements.items()}
    )


def parse_yes_no_flags(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse 'yes' and 'no' as booleans. Any other string becomes null."""
    return df.withColumns({name: yes_no_flag(name) for name in names})


def scale_currency(
    df: DataFrame, amount_cols: Mapping[str, str], exchange_rate: float
) -> DataFrame:
    """Add amounts converted to another currency. ``amount_cols`` maps each new column to its source column."""
    return df.withColumns(
        {
            name: column(source_col) * exchange_rate
            for name, source_col in amount_cols.items()
        }
    )


def recency_bucket(
    df: DataFrame, date_col: ColumnLike, name: str = "is_recent"
) -> DataFrame:
    """Label each row by the age of its quote relative to the latest date in the DataFrame."""
    max_date = df.agg(F.max(column(date_col))).first()[0]
    return df.withColumn(name, recency_label(date_col, lit(max_date).cast("date")))


def with_log_targets(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Add ``log_<target>`` for each target whose minimum exceeds 1, which excludes add-ons that can be free."""
    min_values = df.agg(*(F.min(column(target)) for target in targets)).first()
    eligible_targets = [
        target
        for target, min_value in zip(targets, min_values, strict=True)
        if min_value is not None and min_value > 1
    ]
    return df.withColumns(
        {f"log_{target}": log(column(target)) for target in eligible_targets}
    )


def any_negative(price_cols: Sequence[str]) -> Column:
    """Return a condition that is true if any price is negative, ignoring nulls."""
    return least(lit(0.0), *map(column, price_cols)) < 0


def drop_negative_predictions(df: DataFrame, price_cols: Sequence[str]) -> DataFrame:
    """Drop the quotes for which any model predicts a negative price."""
    return df.where(~any_negative(price_cols))


def business_rule_audit(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute row counts for each rule in a single pass.

    ``failing`` counts the rows that fail the rule, ``removed`` those for which it is the first failure, and
    ``remaining`` those that pass it and all earlier rules.
    """
    rule_names = dict(enumerate(rules, start=1))
    checks_df = df.select(
        *(
            rules[name].eqNullSafe(True).alias(f"passes_{rule_no}")
            for rule_no, name in rule_names.items()
        )
    )
    when_clauses = " ".join(
        f"when not passes_{rule_no} then {rule_no}" for rule_no in rule_names
    )
    counts_df = checks_df.withColumn(
        "first_failed", expr(f"case {when_clauses} else {len(rules) + 1} end")
    ).selectExpr(
        *(
            f"count_if(not passes_{rule_no}) as failing_{rule_no}"
            for rule_no in rule_names
        ),
        *(
            f"count_if(first_failed = {rule_no}) as removed_{rule_no}"
            for rule_no in rule_names
        ),
        *(
            f"count_if(first_failed > {rule_no}) as remaining_{rule_no}"
            for rule_no in rule_names
        ),
    )
    metrics = ("failing", "removed", "remaining")
    audit_rows = (
        {
            "rule_no": rule_no,
            "rule": name,
            **{metric: col(f"{metric}_{rule_no}") for metric in metrics},
        }
        for rule_no, name in rule_names.items()
    )
    return fan_out(counts_df, [], audit_rows)


def business_rule_filter(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the rows that pass every rule, and the number of rows removed per rule.

    Each removed row is attributed to the first rule it fails.
    """
    removed_counts = {
        row["rule"]: row["removed"] for row in business_rule_audit(df, rules).collect()
    }
    return filter_rows(df, rules.values()), removed_counts
