"""Infer competitor tariffs from crawled prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemarket.datasets.casco import CRAWLER_LEGACY_NAMES
from quotemarket.market import INSURERS, price_columns
from quotemarket.operators import spreads, sweeps
from quotemarket.operators.cleaning import align_schema
from quotemarket.operators.form_features import CLAIMS
from quotemarket.operators.market_views import missing_quote_keys
from quotemarket.operators.reshape import unpivot_non_null
from quotemarket.sources.files import write_and_reload
from quotemarket.sources.tables import load_table
from quotemarket.sources.workspace import resolve_output_folder

INTEGER_SWEEPS = ("contractor_age", "vehicle_power", "postal_code")
ALL_SWEEPS = (*INTEGER_SWEEPS, "vehicle_value", "bonus_malus_current")


def _load_sweep_points(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str],
    last_offer: bool = False,
) -> DataFrame:
    return sweeps.sweep_points(
        load_table(spark, data_dir, "crawl_quotes"),
        price_columns(),
        features,
        last_offer,
    )


def price_brackets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tariff brackets (ages, powers or postal codes that share a price), partitioned by insurer and feature."""
    brackets = sweeps.price_brackets(
        _load_sweep_points(spark, data_dir, INTEGER_SWEEPS, last_offer=True), INSURERS
    )
    path = f"{resolve_output_folder(spark, 'brackets', output_dir)}/brackets.parquet"
    return write_and_reload(brackets, path, ["insurer", "varied_feature"])


def merge_age_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the age brackets from all crawls into non-overlapping intervals per profile and insurer."""
    brackets = sweeps.bracket_intervals(
        _load_sweep_points(spark, data_dir, ["contractor_age"], last_offer=True),
        INSURERS,
    )
    return sweeps.merge_intervals(brackets, ["base_profile", "insurer"])


def relativity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each competitor's prices along a swept feature, relative to its price at the feature's lowest value."""
    return sweeps.relativity_curve(
        _load_sweep_points(spark, data_dir, ALL_SWEEPS), INSURERS
    )


def snapshot_price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute competitor price ratios between consecutive crawls of identical profiles."""
    return sweeps.snapshot_ratio(
        _load_sweep_points(spark, data_dir, ALL_SWEEPS), INSURERS
    )


def changed_age_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which competitors changed their age brackets between a profile's first and last crawl."""
    changes = sweeps.changed_brackets(
        _load_sweep_points(spark, data_dir, ["contractor_age"]), INSURERS
    )
    return changes.drop("varied_feature").withColumnRenamed("compared", "ages")


def representative_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a few postal codes per sweep that cover all competitor price zones, so later crawls can skip the rest."""
    representatives = sweeps.representative_values(
        _load_sweep_points(spark, data_dir, ["postal_code"]), INSURERS
    )
    return representatives.drop("varied_feature").withColumnRenamed("x", "postal_code")


def missing_offer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postal codes with no quoted price, per snapshot and competitor."""
    quotes = align_schema(
        load_table(spark, data_dir, "crawl_quotes"), rename=CRAWLER_LEGACY_NAMES
    )
    return missing_quote_keys(quotes, price_columns(), "snapshot_name", "postal_code")


def proportionality_check(
    spark: SparkSession, data_dir: str, target: str = "arvix_price"
) -> DataFrame:
    """Check whether a competitor's price is proportional to vehicle value within groups of comparable profiles."""
    group_cols = [
        "postal_code",
        "contractor_age",
        "vehicle_power",
        "vehicle_engine_size",
        "bonus_malus_current",
    ]
    quotes = load_table(spark, data_dir, "crawl_quotes")
    return spreads.proportionality_check(
        quotes, group_cols, "vehicle_value", target, "id_case"
    )


def equal_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each feature among offers with an identical liability price."""
    features = [
        "vehicle_power",
        "vehicle_engine_size",
        "vehicle_make_year",
        "vehicle_planned_annual_mileage",
        CLAIMS,
    ]
    return spreads.equal_price_spread(
        load_table(spark, data_dir, "site_offers"), price_columns("basic"), features
    )


def group_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liability price range and median per postal code and competitor, with the min and max quotes."""
    offers = load_table(spark, data_dir, "site_offers").where(
        "contractor_postal_code is not null"
    )
    prices = unpivot_non_null(
        offers,
        ["id_case", "contractor_postal_code"],
        price_columns("basic"),
        "insurer",
        "price",
    )
    return spreads.group_spread(
        prices, ["contractor_postal_code", "insurer"], "price", "id_case"
    )
