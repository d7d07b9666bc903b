"""Derive, validate and encode model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, posexplode, when

from quotemarket.datasets.liability import outlier_segments, plausibility_rules
from quotemarket.functions.columns import column, nested_literal
from quotemarket.functions.numbers import percent
from quotemarket.market import AS_OF, INSURERS, TRAINING_END
from quotemarket.models.config import FOLDS, VALIDATION_SHARE
from quotemarket.operators import cleaning, encoding, profiling, sampling, tariffs
from quotemarket.operators.reshape import fan_out, unpivot_non_null
from quotemarket.operators.validation import load_form, validate_rows
from quotemarket.session import run_concurrently
from quotemarket.sources.files import write_and_reload
from quotemarket.sources.storage import Storage
from quotemarket.sources.tables import TableCatalog, load_table
from quotemarket.sources.workspace import checkpoint, resolve_output_folder


def territory_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each insurer's published territory per crawled quote, using its fallback for unlisted postal codes."""
    tables = TableCatalog(spark, data_dir)
    quotes = tariffs.with_territories(
        tables["crawl_quotes"], tables["tariff_lookups"], INSURERS
    )
    insurer_fields = (
        {
            "insurer": insurer,
            "listed": col(f"{insurer}_listed"),
            "territory": col(f"{insurer}_territory"),
        }
        for insurer in INSURERS
    )
    return fan_out(quotes, ["id_case"], insurer_fields)


def age_bracket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each crawled quote an age bracket for every insurer that publishes brackets."""
    tables = TableCatalog(spark, data_dir)
    brackets = checkpoint(tariffs.published_brackets(tables["tariff_lookups"]))
    bracketed = tariffs.bracket_rows(tables["crawl_quotes"], brackets, "contractor_age")
    return bracketed.select("id_case", "insurer", "label", "bracket")


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag aggregator prices that are high outliers in both their vehicle power and customer age segments."""
    flags = {f"{insurer}_outlier": f"{insurer}_price" for insurer in INSURERS[:4]}
    segments = outlier_segments(AS_OF)
    quotes = profiling.segment_outliers(
        load_table(spark, data_dir, "aggregator_quotes"), flags, segments
    )
    return quotes.select("unique_id", *segments, *flags)


def business_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aggregator quotes rejected by each plausibility rule, applied independently and in sequence."""
    quotes = load_table(spark, data_dir, "aggregator_quotes")
    return cleaning.business_rule_audit(quotes, plausibility_rules(AS_OF)).drop("rule")


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode makers, models and postal codes. Categories unseen in the training period become null."""
    code_cols = {
        "vehicle_maker": "maker_code",
        "vehicle_model": "model_code",
        "contractor_postal_code": "postal_code_code",
    }
    offers = load_table(spark, data_dir, "site_offers")
    categories = encoding.category_table(
        offers.where(col("crawling_date") < TRAINING_END), list(code_cols)
    )
    categories = write_and_reload(
        categories,
        f"{resolve_output_folder(spark, 'categories', output_dir)}/categories.parquet",
        ["feature"],
    )
    known_maker = when(col("maker_code").isNotNull(), col("vehicle_maker")).alias(
        "vehicle_maker"
    )
    return encoding.ordinal_encode(offers, categories, code_cols).select(
        "id_case", known_maker, *code_cols.values()
    )


def unseen_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of newer offers with a category unseen in training, per feature, as a retraining signal."""
    features = [
        "vehicle_maker",
        "vehicle_model",
        "vehicle_fuel_type",
        "contractor_postal_code",
    ]
    offers = load_table(spark, data_dir, "site_offers")
    is_training = (col("crawling_date") < TRAINING_END).eqNullSafe(True)
    categories = encoding.category_table(offers.where(is_training), features)
    new_offers = offers.where(~is_training)
    new_offers = new_offers.withColumns(
        {f"had_{name}": col(name).isNotNull() for name in features}
    )
    counts = encoding.align_categories(new_offers, categories, features).selectExpr(
        *(
            f"struct(count_if(had_{name}) as offers, count({name}) as known) as {name}"
            for name in features
        )
    )
    feature_counts = unpivot_non_null(counts, [], features, "feature", "n")
    unseen = feature_counts.selectExpr(
        "feature", "n.offers", "n.offers - n.known as unseen"
    )
    return unseen.withColumn("percent", percent("unseen", "offers"))


def offer_form_violations(
    spark: SparkSession, data_dir: str, form_path: str | None = None
) -> DataFrame:
    """Count crawled offers that would fail request validation, per form field. Models still train on these offers."""
    validated = validate_rows(
        load_table(spark, data_dir, "site_offers"), load_form(form_path)
    )
    return (
        validated.select(explode("violations").alias("field"))
        .groupBy("field")
        .agg(count("*").alias("offers"))
    )


def dummy_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dummy-encode and save four crawled quote features, verify the round trip, and count rows per indicator."""
    features = [
        "vehicle_fuel_type",
        "bonus_malus_current",
        "payment_frequency",
        "payment_method",
    ]
    folder = resolve_output_folder(spark, "indicators", output_dir)
    storage = Storage(spark)
    quotes = (
        load_table(spark, data_dir, "crawl_quotes")
        .select("id_case", *features)
        .replace(encoding.MISSING, None)
    )

    storage.create_json(
        f"{folder}/manifest.json",
        encoding.feature_manifest(quotes, features, dummies=features),
    )
    manifest = storage.read_json(f"{folder}/manifest.json")
    encoded = write_and_reload(
        encoding.dummy_encode(quotes, manifest), f"{folder}/indicators.parquet"
    )
    decoded = encoding.dummy_decode(encoded, manifest)
    expected, actual = run_concurrently(
        spark,
        [lambda: encoding.fingerprint(quotes), lambda: encoding.fingerprint(decoded)],
    )
    if expected != actual:
        raise ValueError(
            f"The indicators in {folder} don't decode to the original values"
        )

    indicator_metadata = [
        {
            "feature": indicator.feature,
            "category": indicator.category,
            "column_name": indicator.name,
            "manifest": "#".join(manifest[indicator.feature]["categories"]),
        }
        for indicator in encoding.indicators(manifest)
    ]
    schema = "array<struct<feature string, category string, column_name string, manifest string>>"
    counts = encoded.agg(
        array(
            *(
                count_if(column(name) == 1)
                for name in encoding.expand_manifest(manifest)
            )
        )
    )
    indicator_counts = counts.toDF("counts").select(
        posexplode("counts").alias("position", "ones")
    )
    return indicator_counts.withColumn(
        "of", nested_literal(indicator_metadata, schema)[col("position")]
    ).select("of.feature", "of.category", "of.column_name", "ones", "of.manifest")


def stratified_folds(
    spark: SparkSession, data_dir: str, target: str = "arvix_basic_price"
) -> DataFrame:
    """Assign offers with a price to folds stratified by price decile, and flag a 10% validation holdout."""
    offers = checkpoint(
        load_table(spark, data_dir, "site_offers")
        .select("id_case", target)
        .dropna()
        .distinct()
    )
    fold_assignments = sampling.stratified_folds(offers, "id_case", target, FOLDS)
    is_validation = sampling.held_out("id_case", VALIDATION_SHARE).alias("validation")
    return fold_assignments.select("id_case", "stratum", "fold", is_validation)
