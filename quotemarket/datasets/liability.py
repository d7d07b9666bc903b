"""Liability quote sources: a comparison site, an aggregator and delimited offer files."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, month, try_subtract

from quotemarket.datasets.roles import Dataset
from quotemarket.functions.columns import deduplicate_column_names
from quotemarket.functions.dates import elapsed_days, parse_date, years_since
from quotemarket.functions.numbers import ratio
from quotemarket.functions.text import mark_bracketed, parse_number
from quotemarket.market import INSURERS
from quotemarket.operators import cleaning
from quotemarket.operators.form_features import (
    AREA_FEATURES,
    FORM_FEATURES,
    with_form_features,
)
from quotemarket.operators.geography import density, with_postal_area
from quotemarket.operators.profiling import segment_outliers
from quotemarket.operators.reshape import add_codegen_barrier
from quotemarket.operators.tariffs import with_age_factor
from quotemarket.sources.delimited import DelimitedLines

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Each insurer's vehicle valuation. These arrive with the offer, so they are unavailable when scoring new requests.
VALUATION_COLUMNS = tuple(f"{insurer}_vehicle_value" for insurer in INSURERS)

# The aggregator's vehicle_type values for passenger cars.
PASSENGER_CARS = ("Samochody osobowe", "Osobowy")

EXPORT_STRING_COLUMNS = (
    "date_crawled",
    "vehicle_maker",
    "vehicle_model",
    "deductible_level",
)
EXPORT_NUMERIC_COLUMNS = (
    "contractor_birth_year",
    "postal_code",
    "vehicle_make_year",
    "vehicle_power",
    "vehicle_number_of_seats",
)


def site_offers(raw: DataFrame, tables: Tables, as_of: date) -> Dataset:
    """Drop comparison-site offers with a null birth date and derive features from the quote form."""
    df = with_form_features(
        raw.where("contractor_birth_date is not null"), tables["postal_areas"], as_of
    )
    df = cleaning.fill_defaults(
        df, dict.fromkeys(VALUATION_COLUMNS, lit(None).cast("double"))
    )
    non_info_cols = {
        "id_case",
        *FORM_FEATURES,
        *VALUATION_COLUMNS,
        *cleaning.target_columns(df.columns),
    }
    return Dataset.of(
        df, "id_case", info=[name for name in df.columns if name not in non_info_cols]
    )


def plausibility_rules(as_of: date) -> dict[str, Column]:
    """Return the validation rules for customer-entered aggregator quotes, in evaluation order."""
    lead_days = elapsed_days("calculation_time", "policy_start_date")
    return {
        "adult": col("contractor_birth_year") <= as_of.year - 18,
        "licensed at 15 or later": col("driver_licence_year").cast("bigint")
        - col("contractor_birth_year")
        >= 15,
        "licence already issued": col("driver_licence_year") <= as_of.year,
        "car already built": col("vehicle_make_year") <= as_of.year,
        "power of a car": col("vehicle_power") >= 20,
        "engine of a car": col("vehicle_engine_size") >= 100,
        "weight of a car": col("vehicle_weight_min") >= 200,
        "worth of a car": col("worth") > 100,
        "private use": col("vehicle_usage") == "private",
        "passenger car": col("vehicle_type").isin(*PASSENGER_CARS),
        "starts within 100 days": lead_days < 100,
        "starts after the quote": lead_days >= 0,
    }


def outlier_segments(as_of: date) -> dict[str, Column]:
    """Return the segmentation expressions for aggregator price outlier detection: vehicle power and customer age."""
    return {
        "power_bin": col("vehicle_power"),
        "age_bin": years_since("contractor_birth_year", as_of),
    }


def aggregator(raw: DataFrame, tables: Tables, as_of: date) -> Dataset:
    """Keep valid aggregator quotes with known postal codes, adding age factors, outlier flags and log targets."""
    price_cols = cleaning.target_columns(raw.columns)
    outlier_flags = {f"{name}_outlier": name for name in price_cols}
    segments = outlier_segments(as_of)
    df = with_postal_area(
        raw,
        tables["postal_areas"],
        "postal_code",
        [*AREA_FEATURES, density()],
        how="inner",
    )
    df = cleaning.with_log_targets(
        segment_outliers(df, outlier_flags, segments).drop(*segments), price_cols
    )
    df, drop_counts = cleaning.business_rule_filter(df, plausibility_rules(as_of))
    logger.info(
        "Plausibility rules removed %d rows: %s", sum(drop_counts.values()), drop_counts
    )

    df = add_codegen_barrier(df).withColumns(
        {
            "contractor_age": years_since("contractor_birth_year", as_of),
            "driver_experience": years_since("driver_licence_year", as_of),
            "licence_at_age": try_subtract(
                "driver_licence_year", "contractor_birth_year"
            ),
            "vehicle_age": years_since("vehicle_make_year", as_of),
            "time_delta": elapsed_days("calculation_time", "policy_start_date"),
            "policy_start_month": month("policy_start_date"),
            "vehicle_maker": mark_bracketed("vehicle_maker"),
            "weight_to_power": ratio("vehicle_weight_max", "vehicle_power"),
        }
    )
    lookup_df = tables["tariff_lookups"]
    df = with_age_factor(
        df, lookup_df, "Contractor age factor", "contractor_age", "age_factor"
    )
    df = with_age_factor(
        df, lookup_df, "Vehicle age factor", "vehicle_age", "vehicle_age_factor"
    )
    info_cols = [
        "calculation_time",
        "policy_start_date",
        "postal_code",
        "vehicle_type",
        "vehicle_usage",
        "vehicle_make_year",
        "contractor_birth_year",
        "driver_licence_year",
        *outlier_flags,
    ]
    return replace(
        Dataset.of(df, "unique_id", info_cols, owners=outlier_flags),
        notes={"removed_by_rule": drop_counts},
    )


def exported(raw: DataFrame, tables: Tables, as_of: date) -> Dataset:
    """Union delimited offer files by column name, parse numeric columns, and add age and recency features.

    ``notes["target_names"]`` maps each stored price column to its sanitised name. The two differ only when several
    headers sanitise to the same name.
    """
    reader = DelimitedLines(raw)
    headers = list(
        dict.fromkeys(
            [*EXPORT_STRING_COLUMNS, *EXPORT_NUMERIC_COLUMNS, *reader.column_names()]
        )
    )
    reserved = [
        "line_id",
        "file_name",
        "line_no",
        "contractor_age",
        "vehicle_age",
        "is_recent",
    ]
    header_by_col = dict(
        zip(
            deduplicate_column_names([*reserved, *map(cleaning.safe_name, headers)])[
                len(reserved) :
            ],
            headers,
            strict=True,
        )
    )
    targets = {
        name: cleaning.safe_name(header)
        for name, header in header_by_col.items()
        if header.endswith("_price")
    }

    df = add_codegen_barrier(reader.read(header_by_col)).withColumns(
        {
            "line_id": concat_ws(":", "file_name", "line_no"),
            "date_crawled": parse_date("date_crawled", "_"),
            **{
                name: parse_number(name) for name in [*EXPORT_NUMERIC_COLUMNS, *targets]
            },
        }
    )
    df = cleaning.recency_bucket(df, "date_crawled").withColumns(
        {
            "contractor_age": years_since("contractor_birth_year", as_of),
            "vehicle_age": years_since("vehicle_make_year", as_of),
        }
    )
    info_cols = [
        "file_name",
        "line_no",
        "date_crawled",
        "contractor_birth_year",
        "vehicle_make_year",
    ]
    return replace(
        Dataset.of(df, "line_id", info_cols, targets=list(targets)),
        notes={"target_names": targets},
    )
