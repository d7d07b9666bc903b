"""Own-damage (casco) quote sources, normalised to the crawler schema so one set of models can score them all."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotemarket.datasets.roles import Dataset
from quotemarket.functions.dates import normalise_date, parse_date, years_since
from quotemarket.functions.prices import rank1_price
from quotemarket.functions.text import model_of_trim
from quotemarket.market import EUR_RATE, price_columns
from quotemarket.operators import cleaning
from quotemarket.operators.geography import with_postal_area, with_postal_prefixes
from quotemarket.operators.joins import enrich
from quotemarket.operators.ordering import with_key_ranks, number_duplicates
from quotemarket.operators.sampling import sample_jointly
from quotemarket.operators.tariffs import with_tariff_features

Tables = Mapping[str, DataFrame]

DEDUCTIBLE_COLUMNS = ("deductible_percentage", "deductible_amount")
RIDER_COLUMNS = ("legal_protection", "assistance")
EQUIPMENT_COLUMNS = ("vehicle_equipment_ac", "vehicle_equipment_navigation")
FLAG_COLUMNS = (*RIDER_COLUMNS, *EQUIPMENT_COLUMNS)

# Option columns missing from some sources. Columns in the same group are always sampled jointly.
OPTION_GROUPS = (
    DEDUCTIBLE_COLUMNS,
    ("bonus_malus_casco",),
    RIDER_COLUMNS,
    EQUIPMENT_COLUMNS,
)

# Defaults the crawler used before it started recording these fields.
CRAWLER_DEFAULTS = {
    "payment_frequency": "yearly",
    "payment_method": "bank_transfer",
    "deductible_percentage": 10,
    "deductible_amount": 100_000,
    **dict.fromkeys(FLAG_COLUMNS, False),
}

# Mappings from source-specific column names and values to the canonical ones.
CRAWLER_LEGACY_NAMES = {
    "zorvat_price": "faxel_price",
    "vehicle_equipment_air_conditioning": "vehicle_equipment_ac",
}
CRAWLER_VALUE_MAPPINGS = {"vehicle_fuel_type": {"Benzin": "petrol", "benzin": "petrol"}}
BROKER_PRICE_NAMES = {
    "arvix_a_price": "arvix_price",
    "cendra_a_price": "cendra_price",
    "elmur_b_price": "elmur_price",
}
BROKER_VALUE_MAPPINGS = {
    "vehicle_fuel_type": {"benzin": "petrol"},
    "payment_frequency": {"half_year": "half_yearly"},
}

# Default value in euros for a car with no list price, and the earliest model year worth quoting for casco.
ASSUMED_VALUE_EUR = 15_000
MIN_CASCO_YEAR = 2014

INFO_COLUMNS = (
    "id_case",
    "row_id",
    "snapshot_name",
    "date_crawled",
    "base_profile",
    "varied_feature",
    "feed",
    "calculation_time",
    "policy_start_date",
    "vehicle_type",
    "vehicle_trim",
    "vehicle_list_code",
    "vehicle_make_year",
    "contractor_gender",
    "contractor_birth_year",
    "driver_licence_year",
)
LOADING_COLUMNS = ("payment_frequency", "payment_method", *DEDUCTIBLE_COLUMNS)


def _to_crawler_dataset(df: DataFrame, tables: Tables, key_col: str) -> Dataset:
    df, owners = with_tariff_features(
        with_postal_prefixes(df), tables["tariff_lookups"], price_columns()
    )
    return Dataset.of(
        df,
        key_col,
        [name for name in INFO_COLUMNS if name != key_col],
        LOADING_COLUMNS,
        owners,
    )


def _with_coordinates(df: DataFrame, tables: Tables) -> DataFrame:
    return with_postal_area(
        df, tables["postal_areas"], "postal_code", ["latitude", "longitude"]
    )


def _drop_price_columns(df: DataFrame) -> DataFrame:
    return df.drop(*cleaning.target_columns(df.columns))


def _prepare_crawl(raw: DataFrame) -> DataFrame:
    df = cleaning.recode_values(
        cleaning.align_schema(raw, rename=CRAWLER_LEGACY_NAMES), CRAWLER_VALUE_MAPPINGS
    )
    return cleaning.recency_bucket(
        df.withColumn("date_crawled", parse_date("date_crawled", "_")), "date_crawled"
    )


def _prepare_broker_quotes(raw: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    """Apply the preprocessing steps shared by all broker feeds."""
    df = cleaning.recode_values(
        cleaning.coerce_types(raw, {"postal_code": "int"}), BROKER_VALUE_MAPPINGS
    ).withColumns(
        {
            "date_crawled": col("calculation_time").cast("date"),
            "policy_start_date": normalise_date("policy_start_date", "-"),
            "vehicle_trim": col("vehicle_model"),
            "vehicle_model": model_of_trim("vehicle_model"),
            "contractor_age": years_since("contractor_birth_year", as_of),
            "vehicle_age": years_since("vehicle_make_year", as_of),
            "licence_age": years_since("driver_licence_year", as_of),
            "payment_method": lit(CRAWLER_DEFAULTS["payment_method"]),
        }
    )
    return _with_coordinates(cleaning.recency_bucket(df, "date_crawled"), tables)


def crawled(raw: DataFrame, tables: Tables, as_of: date) -> Dataset:
    """Process crawler deliveries of any schema, adding defaults, recency, row numbers and the lowest market price."""
    df = cleaning.fill_defaults(_prepare_crawl(raw), CRAWLER_DEFAULTS)
    df = df.withColumn("rank1_price", rank1_price(cleaning.target_columns(df.columns)))
    return _to_crawler_dataset(with_key_ranks(df, "id_case"), tables, "id_case")


def bought(raw: DataFrame, tables: Tables, as_of: date) -> Dataset:
    """Filter purchased broker quotes to private customers' passenger cars and enrich them with list prices."""
    private_car_filters = [
        col("vehicle_type") == "passenger_car",
        ~col("contractor_gender").eqNullSafe("company"),
    ]
    df = cleaning.align_schema(
        raw, rename=BROKER_PRICE_NAMES, require={"postal_code": "int"}
    )
    df = _prepare_broker_quotes(
        cleaning.filter_rows(df, private_car_filters), tables, as_of
    )
    df = cleaning.fill_defaults(
        cleaning.parse_yes_no_flags(df, FLAG_COLUMNS),
        dict.fromkeys(FLAG_COLUMNS, False),
    )
    lookup_cols = [col("car_value").alias("vehicle_value")]
    df = enrich(
        df,
        tables["vehicle_catalogue"],
        "vehicle_list_code",
        "list_code",
        lookup_cols,
        "car_trim_id",
    )
    return _to_crawler_dataset(df, tables, "unique_id")


def _with_sampled_options(
    df: DataFrame, donor_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return sample_jointly(df, donor_df, OPTION_GROUPS, key_cols, seed="options")


def portfolio(raw: DataFrame, tables: Tables, as_of: date) -> Dataset:
    """Prepare policies for scoring: drop prices and sample each option group jointly from crawled quotes."""
    profiles_df = _drop_price_columns(raw).drop(
        *(name for group in OPTION_GROUPS for name in group)
    )
    df = _prepare_broker_quotes(profiles_df, tables, as_of).withColumn(
        "vehicle_value", lit(ASSUMED_VALUE_EUR / EUR_RATE)
    )
    df = _with_sampled_options(
        number_duplicates(df, "_copy"), tables["crawl_quotes"], ["unique_id", "_copy"]
    )
    return _to_crawler_dataset(df.drop("_copy"), tables, "unique_id")


def logged(raw: DataFrame, tables: Tables, as_of: date) -> Dataset:
    """Filter logged enquiries to newer cars with a postal code and prepare them for scoring with ``portfolio``."""
    eligibility_filters = [
        col("vehicle_make_year") >= MIN_CASCO_YEAR,
        col("postal_code").isNotNull(),
    ]
    return portfolio(cleaning.filter_rows(raw, eligibility_filters), tables, as_of)


def sampled(raw: DataFrame, tables: Tables, as_of: date) -> Dataset:
    """Process sampled crawl profiles: drop prices, assign new ids and sample options from real customer quotes."""
    customer_quotes_df = cleaning.parse_yes_no_flags(
        tables["broker_quotes"].where("feed = 'bought'"), FLAG_COLUMNS
    )
    df = with_key_ranks(
        _drop_price_columns(_prepare_crawl(raw)), "id_case", "unique_id"
    )
    df = _with_sampled_options(
        _with_coordinates(df, tables), customer_quotes_df, ["id_case"]
    )
    return _to_crawler_dataset(df, tables, "unique_id")


def with_default_terms(dataset: Dataset) -> Dataset:
    """Fill missing payment terms and deductibles with the crawler defaults so that loading factors match."""
    df = cleaning.fill_defaults(
        dataset.rows, {name: CRAWLER_DEFAULTS[name] for name in LOADING_COLUMNS}
    )
    return replace(
        dataset, rows=df, roles=replace(dataset.roles, on_top=list(LOADING_COLUMNS))
    )


def as_delivered(raw: DataFrame, tables: Tables, as_of: date) -> Dataset:
    """Assign column roles to quotes that need no cleaning, using the first column as the key."""
    key_col = raw.columns[0]
    return Dataset.of(
        raw,
        key_col,
        [name for name in INFO_COLUMNS if name != key_col],
        LOADING_COLUMNS,
    )
