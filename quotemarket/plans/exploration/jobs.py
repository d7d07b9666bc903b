"""Profile and compare the raw quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, lower, regexp_substr

from quotemarket.functions.dates import years_since
from quotemarket.functions.prices import rank1_price
from quotemarket.market import AS_OF, price_columns
from quotemarket.operators import profiling
from quotemarket.operators.cleaning import coerce_types, target_columns
from quotemarket.operators.joins import missing_keys, value_overlap
from quotemarket.operators.neighbours import find_nearest_neighbours
from quotemarket.operators.spreads import first_and_last
from quotemarket.plans import inputs
from quotemarket.sources.tables import TableCatalog, load_table


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, dispersion and exact quartiles for each numeric column of the site offers."""
    offers = load_table(spark, data_dir, "site_offers").drop("id_case")
    return profiling.describe_features(offers, profiling.numeric_columns(offers))


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each site offer column, as category shares or a histogram."""
    offers = load_table(spark, data_dir, "site_offers").drop("id_case")
    return profiling.value_distribution(offers, offers.columns)


def price_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of each aggregator price, raw and log-transformed, to help choose the training scale."""
    quotes = load_table(spark, data_dir, "aggregator_quotes")
    return profiling.skewness_report(quotes, target_columns(quotes.columns))


def approx_offer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and quartiles of the lowest liability price per postal region in a single pass."""
    region = coalesce(
        regexp_substr("contractor_postal_code", lit(r"\A\d\d")), lit("unknown")
    )
    offers = load_table(spark, data_dir, "site_offers")
    min_price = rank1_price(list(price_columns("basic").values()))
    return profiling.approx_overview(
        offers, region.alias("postal_prefix"), "contractor_personal_id", min_price
    )


def unique_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the site offers by customer and vehicle, keeping the first and last arvix price."""
    key_cols = [
        "contractor_personal_id",
        "contractor_postal_code",
        "vehicle_maker",
        "vehicle_model",
        "vehicle_make_year",
    ]
    profiles = first_and_last(
        load_table(spark, data_dir, "site_offers"),
        key_cols,
        "id_case",
        "arvix_basic_price",
    )
    return profiles.select(
        "first_id",
        "last_id",
        *key_cols,
        "deliveries",
        "quotes",
        "first_price",
        "last_price"
    )


def trim_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vehicle trim, case-insensitively, in crawled profiles and in real customer quotes."""
    tables = TableCatalog(spark, data_dir)
    crawled = tables["crawl_quotes"].select(lower("vehicle_trim").alias("trim_text"))
    bought = (
        tables["broker_quotes"]
        .where("feed = 'bought'")
        .select(lower("vehicle_model").alias("trim_text"))
    )
    return value_overlap(crawled, bought, ["trim_text"]).toDF(
        "trim_text", "crawled", "bought"
    )


def unmatched_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postal codes found only in crawled profiles or only in customer quotes, with row counts per source."""
    tables = TableCatalog(spark, data_dir)
    customers = coerce_types(tables["broker_quotes"], {"postal_code": "int"})
    return missing_keys(tables["crawl_quotes"], customers, ["postal_code"]).toDF(
        "postal_code", "crawled", "customers"
    )


def similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sampled profile's exact nearest neighbour and the arvix price difference (neighbour minus own)."""
    profiles = inputs.sampled_profiles(spark, data_dir)
    pairs = find_nearest_neighbours(
        profiles,
        "id_case",
        ["contractor_age", "licence_age", "vehicle_age", "vehicle_power"],
    )
    prices = profiles.select("id_case", "arvix_price")
    pairs_with_prices = pairs.join(prices, "id_case").join(
        prices.toDF("neighbour_id", "other"), "neighbour_id"
    )
    return pairs_with_prices.selectExpr(
        "id_case", "neighbour_id", "similarity", "other - arvix_price as price_gap"
    )


def approx_similar_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest neighbour for each aggregator quote, within twice the minimum cosine distance."""
    quotes = load_table(spark, data_dir, "aggregator_quotes").select(
        "unique_id",
        years_since("contractor_birth_year", AS_OF).alias("contractor_age"),
        years_since("driver_licence_year", AS_OF).alias("driver_experience"),
        years_since("vehicle_make_year", AS_OF).alias("vehicle_age"),
        "vehicle_power",
        "number_of_damages",
    )
    return find_nearest_neighbours(
        quotes.distinct(), "unique_id", quotes.columns[1:], slack=2.0
    )
