"""Ingest raw source data into registered datasets.

Each ``process_*`` job writes its full dataset to the registry at ``output_dir``, reads it back, and returns the
columns that were derived or modified during processing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemarket.datasets.casco import OPTION_GROUPS
from quotemarket.datasets.processing import SOURCES
from quotemarket.datasets.registry import Registry
from quotemarket.datasets.roles import Dataset
from quotemarket.functions.columns import column
from quotemarket.functions.prices import offer_count, rank1_price
from quotemarket.functions.text import parse_number
from quotemarket.market import AS_OF, price_columns
from quotemarket.operators.bounded import repartition_if_small
from quotemarket.operators.geography import postal_dimension
from quotemarket.operators.reshape import fan_out
from quotemarket.operators.validation import load_form, route_by_validity, validate_json
from quotemarket.sources import snapshots
from quotemarket.sources.delimited import DelimitedLines
from quotemarket.sources.files import load_dimensions, write_and_reload, write_table
from quotemarket.sources.schemas import SCHEMAS
from quotemarket.sources.tables import TableCatalog, load_table, table_path
from quotemarket.sources.workspace import resolve_output_folder

_OPTIONS = [name for group in OPTION_GROUPS for name in group]


def _process_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    source: str,
    table: str,
    predicate: Column | str = "true",
) -> Dataset:
    """Filter a raw table, run the source's processing, register the dataset under the source name, and reload it."""
    tables = TableCatalog(spark, data_dir)
    registry = Registry(spark, resolve_output_folder(spark, "datasets", output_dir))
    dataset = SOURCES[source].process(tables[table].where(predicate), tables, AS_OF)
    return registry.load(
        registry.register(
            dataset, source, source, [table_path(data_dir, table)]
        ).entry.name
    )


def process_site_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the comparison site's modelling dataset, with age, claim history and postal area features per offer."""
    return _process_source(
        spark, data_dir, output_dir, "site_offers", "site_offers"
    ).rows.select(
        "id_case",
        "birth_year",
        "contractor_age",
        "licence_at_age",
        "driver_experience",
        "vehicle_age",
        "policy_years",
        "county",
        "latitude",
        "density",
        "weight_to_power",
        "ab_flag",
        "years_since_claim",
    )


def process_crawled_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all crawls, in legacy and current schemas, into one dataset with defaults, recency and lowest price."""
    return _process_source(
        spark, data_dir, output_dir, "crawler", "crawl_quotes"
    ).rows.select(
        "id_case",
        "row_id",
        "date_crawled",
        "is_recent",
        "postal_code_2",
        "postal_code_3",
        "vehicle_fuel_type",
        "payment_frequency",
        "payment_method",
        "deductible_percentage",
        "deductible_amount",
        "vehicle_equipment_ac",
        "assistance",
        "faxel_price",
        "rank1_price",
    )


def process_bought_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform quotes bought from a broker to the crawler schema, and enrich them with list prices and coordinates."""
    return _process_source(
        spark, data_dir, output_dir, "bought_quotes", "broker_quotes", "feed = 'bought'"
    ).rows.select(
        "unique_id",
        "postal_code",
        "policy_start_date",
        "vehicle_trim",
        "vehicle_model",
        "vehicle_value",
        "latitude",
        "contractor_age",
        "vehicle_age",
        "licence_age",
        "vehicle_equipment_ac",
        "assistance",
        "vehicle_fuel_type",
        "payment_frequency",
        "arvix_price",
    )


def process_logged_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare logged enquiries for newer vehicles for scoring, sampling missing options from crawled quotes."""
    return _process_source(
        spark, data_dir, output_dir, "logged_quotes", "broker_quotes", "feed = 'logged'"
    ).rows.select(
        "unique_id",
        "contractor_age",
        "vehicle_age",
        "licence_age",
        "postal_code_2",
        "latitude",
        "vehicle_value",
        *_OPTIONS,
    )


def process_portfolio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare an insurer's full portfolio for scoring, with recency and options sampled from crawled quotes."""
    dataset = _process_source(
        spark, data_dir, output_dir, "portfolio", "broker_quotes", "feed = 'portfolio'"
    )
    return dataset.rows.select(
        "unique_id",
        "contractor_age",
        "vehicle_age",
        "vehicle_value",
        "is_recent",
        *_OPTIONS,
    )


def process_sampled_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare sampled crawl profiles for scoring: add new IDs, coordinates, and options sampled from real customers."""
    dataset = _process_source(
        spark,
        data_dir,
        output_dir,
        "sampled_profiles",
        "crawl_quotes",
        "base_profile is null",
    )
    return dataset.rows.select(
        "id_case",
        "unique_id",
        "postal_code_2",
        "postal_code_3",
        "latitude",
        "longitude",
        *_OPTIONS,
    )


def process_aggregator_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive features for aggregator quotes that pass the plausibility rules. Ineligible log targets are null."""
    quotes = _process_source(
        spark, data_dir, output_dir, "aggregator", "aggregator_quotes"
    ).rows
    log_targets = ("log_arvix_price", "log_arvix_isolated_price")
    return quotes.select(
        "unique_id",
        "contractor_age",
        "driver_experience",
        "vehicle_age",
        "time_delta",
        "policy_start_month",
        "vehicle_maker",
        "density",
        "weight_to_power",
        "age_factor",
        "vehicle_age_factor",
        *(
            name if name in quotes.columns else lit(None).cast("double").alias(name)
            for name in log_targets
        ),
    )


def process_exported_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the offer files as one dataset with parsed numbers and sanitised target names; return a row per price."""
    dataset = _process_source(
        spark, data_dir, output_dir, "offer_files", "export_lines"
    )
    features = [
        "postal_code",
        "vehicle_number_of_seats",
        "contractor_age",
        "vehicle_age",
        "is_recent",
    ]
    prices = [
        {"target": target, "price": column(name)}
        for name, target in dataset.notes["target_names"].items()
    ]
    null_price = {"target": "", "price": lit(None).cast("double")}
    offers = fan_out(
        dataset.rows, ["file_name", *features], prices or [null_price]
    ).where("price is not null")
    return offers.select("file_name", "target", "price", *features)


def build_postal_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the casco postal code dimension (coordinates, population, area) as a CSV in the dimension folder."""
    folder = resolve_output_folder(spark, "dimensions", output_dir)
    dimension = postal_dimension(load_table(spark, data_dir, "postal_areas"))
    write_table(dimension, f"{folder}/postal_codes.csv")
    return load_dimensions(spark, folder, {"postal_codes": dimension.schema})[
        "postal_codes"
    ]


def read_delimited_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read vehicle fields and dovik prices from all offer files, regardless of delimiter and column order."""
    string_cols = ["date_crawled", "vehicle_maker", "vehicle_model", "deductible_level"]
    numeric_cols = ["vehicle_power", "dovik_price"]
    parsed = DelimitedLines(load_table(spark, data_dir, "export_lines")).read(
        {name: name for name in string_cols + numeric_cols}
    )
    return parsed.select(
        "file_name",
        *string_cols,
        *(parse_number(name).alias(name) for name in numeric_cols),
    )


def latest_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive crawled quotes by snapshot, and return the offer count and lowest price per quote in the latest one."""
    archive_path = f"{resolve_output_folder(spark, 'archive', output_dir)}/snapshots"
    price_cols = list(price_columns().values())
    snapshots.archive_snapshots(
        load_table(spark, data_dir, "crawl_quotes"), archive_path
    )
    return snapshots.read_latest_snapshot(
        spark, archive_path, SCHEMAS["crawl_quotes"]
    ).select(
        "id_case",
        "snapshot_name",
        "snapshot_date",
        offer_count(price_cols).alias("offers"),
        rank1_price(price_cols).alias("rank1_price"),
    )


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    form_path: str | None = None,
) -> DataFrame:
    """Validate price requests against the form, writing valid ones with typed columns and quarantining the rest."""
    validated = validate_json(
        repartition_if_small(load_table(spark, data_dir, "quote_requests")),
        load_form(form_path),
    )
    path = f"{resolve_output_folder(spark, 'requests', output_dir)}/requests.parquet"
    requests = write_and_reload(
        route_by_validity(validated, ["request_id", "received_at"]), path, ["status"]
    )
    return requests.select("request_id", "valid", "violations")
