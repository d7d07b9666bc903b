"""Column functions for parsing numbers, flags and codes from the raw text of quote sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from quotemarket.functions.columns import ColumnLike, column, nested_literal

# Position of the entry class A00 on the bonus-malus scale, which starts with 1 for B10.
ENTRY_CLASS = 11

# Number of country tariff zones, used as the offset for the capital's zone numbers.
COUNTRY_ZONES = 7

# Last digits of a personal id that assign a customer to arm 0 or arm 1 of a competitor's A/B price test.
TEST_ARM_DIGITS = ("01357", "24689")


def _extract_int(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), regexp_extract(text, pattern, 1).try_cast("int"))


def parse_number(text: ColumnLike) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double. Return null for other text."""
    text = column(text)
    return when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.cast("double"))


def clean_number(
    text: ColumnLike, strip_tokens: Sequence[str], whole: bool = False
) -> Column:
    """Remove ``strip_tokens`` (units, thousands separators), trim, and parse an unsigned number; null if invalid."""
    text = column(text)
    for token in strip_tokens:
        text = replace(text, lit(token))
    digits = regexp_substr(
        F.trim(text), lit(r"\A\d+\z" if whole else r"\A\d+(?:\.\d+)?\z")
    )
    return digits.try_cast("bigint" if whole else "double")


def recode(text: ColumnLike, replacements: Mapping[str, str]) -> Column:
    """Replace the listed values and keep all others."""
    text = column(text)
    return coalesce(
        try_element_at(nested_literal(dict(replacements), "map<string,string>"), text),
        text,
    )


def yes_no_flag(text: ColumnLike) -> Column:
    """Return true for 'yes', false for 'no' and null for anything else."""
    text = column(text)
    return when(text == "yes", True).when(text == "no", False)


def postal_prefix(postal_code: ColumnLike, length: int) -> Column:
    """Return the first ``length`` characters of a postal code, which identify its region, as an integer."""
    return substring(column(postal_code).cast("string"), 1, length).try_cast("int")


def model_of_trim(trim: ColumnLike) -> Column:
    """Extract the vehicle model from text containing the model and trim separated by two spaces."""
    return substring_index(column(trim), "  ", 1)


def mark_bracketed(text: ColumnLike) -> Column:
    """Append a dash to text containing a square bracket so that it is never parsed as a list."""
    text = column(text)
    return when(text.rlike(r"[\[\]]"), concat(text, lit("-"))).otherwise(text)


def id_ab_flag(personal_id: ColumnLike) -> Column:
    """Return the A/B price test arm for a personal id, or null if the id doesn't end in a digit."""
    last_char = substring(column(personal_id), -1, 1)
    return when(last_char.isin(*TEST_ARM_DIGITS[0]), 0).when(
        last_char.isin(*TEST_ARM_DIGITS[1]), 1
    )


def class_code(bonus_malus: ColumnLike) -> Column:
    """Encode a bonus-malus class as an ordinal that increases with risk: B10 is 1, A00 is 11 and M04 is 15."""
    text = column(bonus_malus)
    return coalesce(
        when(text == "A00", ENTRY_CLASS),
        ENTRY_CLASS - _extract_int(text, r"\AB(\d{1,9})\z"),
        ENTRY_CLASS + _extract_int(text, r"\AM(\d{1,9})\z"),
    )


def zone_number(zone: ColumnLike) -> Column:
    """Parse a published tariff zone as an integer. Insurers use digits, a single letter or 'capital_n'."""
    zone = column(zone)
    return coalesce(
        _extract_int(zone, r"\A(\d+)\z"),
        when(zone.rlike(r"\A[a-z]\z"), F.ascii(zone) - ord("a")),
        COUNTRY_ZONES + _extract_int(zone, r"\Acapital_(\d{1,9})\z"),
    )


def number_ranges(text: ColumnLike) -> Column:
    """Parse inclusive ranges like '18-23' or '1400-2499+8000-8499' into an array of (lo, hi) structs."""

    def parse_bounds(range_text: Column) -> Column:
        bounds = split(range_text, r"\D+")
        return struct(
            bounds[0].try_cast("int").alias("lo"), bounds[1].try_cast("int").alias("hi")
        )

    return transform(
        regexp_extract_all(column(text), lit(r"\d+ *[-–] *\d+"), 0), parse_bounds
    )
