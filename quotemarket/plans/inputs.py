"""Input loaders shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemarket.datasets import casco, liability
from quotemarket.datasets.roles import Dataset
from quotemarket.market import AS_OF, price_columns
from quotemarket.operators import predictions
from quotemarket.operators.bounded import repartition_if_small
from quotemarket.operators.form_features import with_form_features
from quotemarket.operators.loadings import parse_factors
from quotemarket.sources.tables import TableCatalog, load_table


def load_offers_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all site offers, including duplicates, with features derived from their form fields."""
    tables = TableCatalog(spark, data_dir)
    return with_form_features(
        repartition_if_small(tables["site_offers"]), tables["postal_areas"], AS_OF
    )


def build_site_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Build the modelling dataset of site offers on the fly."""
    tables = TableCatalog(spark, data_dir)
    return liability.site_offers(tables["site_offers"], tables, AS_OF)


def build_crawl_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Build the modelling dataset of crawled casco quotes, including sweeps, on the fly."""
    tables = TableCatalog(spark, data_dir)
    return casco.crawled(tables["crawl_quotes"], tables, AS_OF)


def sampled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawled quotes that are not part of a sweep."""
    return load_table(spark, data_dir, "crawl_quotes").where("base_profile is null")


def loading_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all known loading factors and parse them into typed columns."""
    return parse_factors(load_table(spark, data_dir, "loading_factors"))


def load_parking_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the multiplicative parking place loadings included in site offer prices."""
    is_parking_factor = col("feature_names") == lit(["vehicle_parking_place"])
    return loading_factors(spark, data_dir).where(
        (col("factor_type") == "relative") & is_parking_factor
    )


def price_pairs(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ()
) -> DataFrame:
    """Load all stored price predictions joined to their actual crawled prices."""
    tables = TableCatalog(spark, data_dir)
    targets = list(price_columns().values())
    return predictions.price_pairs(
        tables["stored_predictions"], tables["crawl_quotes"], targets, features
    )


def load_latest_price_pairs(
    spark: SparkSession, data_dir: str, target: str, features: Sequence[str]
) -> DataFrame:
    """Load actual and predicted prices for the target's latest price model run."""
    tables = TableCatalog(spark, data_dir)
    latest_run = predictions.latest_price_run(tables["stored_predictions"], target)
    return predictions.price_pairs(
        latest_run, tables["crawl_quotes"], [target], features
    )


def load_labeled_presence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored presence scores with a label for whether the insurer made an offer."""
    tables = TableCatalog(spark, data_dir)
    targets = list(price_columns().values())
    return predictions.presence_cases(
        tables["stored_predictions"], tables["crawl_quotes"], targets
    )


def what_if_strata() -> dict[str, tuple[Column, int]]:
    """Return the predicate and target sample size for each customer segment of a what-if portfolio."""
    return {
        "novice": (col("driver_experience").between(0, 1), 500),
        "new_car": (col("vehicle_age") < 2, 500),
        "young": (col("contractor_age").between(17, 18), 500),
        "senior": (col("contractor_age").between(70, 90), 500),
        "capital": (col("county").contains("Velmora"), 500),
        "general": (col("licence_at_age") == 18, 50_000),
    }
