"""Jobs that choose what to crawl next and export the crawler's input files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemarket.datasets.casco import DEDUCTIBLE_COLUMNS
from quotemarket.functions.dates import years_since
from quotemarket.market import AS_OF, EUR_RATE
from quotemarket.models import training
from quotemarket.models.config import ERROR_MODEL, TreeParams
from quotemarket.models.examples import Examples, DataSplit
from quotemarket.models.report import classifier_tables
from quotemarket.models.store import ModelStore
from quotemarket.operators import geography, profiles, sampling, spreads
from quotemarket.operators.cleaning import scale_currency, target_columns
from quotemarket.operators.predictions import with_error_labels
from quotemarket.operators.profiles import FormLine, Variation
from quotemarket.operators.quantiles import flag_above_quantile
from quotemarket.plans import inputs
from quotemarket.sources.files import write_table
from quotemarket.sources.reports import ReportStore, published
from quotemarket.sources.tables import TableCatalog, load_table
from quotemarket.sources.workspace import checkpoint, resolve_output_folder

# Profiles are selected for crawling if their expected error is above this percentile.
HARD_CASE_PERCENTILE = 85

# Maps each error model feature to its column name in a generated profile.
ERROR_FEATURES = {
    "contractor_age": "age",
    "vehicle_age": "car_age",
    "vehicle_power": "kw",
    "postal_code": "postal_code",
    "bonus_malus_current": "bonus_malus",
}

_PROFILE_TABLES = ("profile_distributions", "vehicle_catalogue", "postal_areas")

# Template for the crawler's quote form.
FORM_TEMPLATE = (
    FormLine("birth_year", f"{AS_OF.year}L - contractor_age", "#birth-iii"),
    FormLine("postal", "postal_code", "#postal"),
    FormLine("maker", "vehicle_maker", "li[title=iii]"),
    FormLine("class", "bonus_malus_current", "#class-iii label[for=iii]"),
    FormLine("worth", "vehicle_value / 1000", "#worth-iii"),
    FormLine(
        "owned_since",
        f"{AS_OF.year}L - vehicle_age",
        "#since-iii",
        used="not vehicle_age <=> 0",
    ),
)


def sample_crawl_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int | None = None,
    policy_start: date = AS_OF,
    seed: str = "profiles",
) -> DataFrame:
    """Generate realistic crawl profiles and write them to CSV. ``count`` defaults to the number sampled so far."""
    tables = TableCatalog(spark, data_dir)
    count = inputs.sampled_profiles(spark, data_dir).count() if count is None else count
    sources = (tables[name] for name in _PROFILE_TABLES)
    batch = profiles.generate_profiles(count, *sources, policy_start, seed)
    batch = scale_currency(batch, {"value_eur": "car_value"}, EUR_RATE)
    write_table(
        batch, f"{resolve_output_folder(spark, 'profiles', output_dir)}/profiles.csv"
    )
    return batch.select(
        "profile_id",
        "age",
        "postal_code",
        "latitude",
        "bonus_malus",
        "class_code",
        "car_make",
        "car_age",
        "car_trim_id",
        "value_eur",
    )


def _error_examples(spark: SparkSession, data_dir: str, target: str) -> Examples:
    """Build training examples from the latest price model's predictions, labelled by whether the error is large."""
    features = list(ERROR_FEATURES)
    labelled_pairs = with_error_labels(
        inputs.load_latest_price_pairs(spark, data_dir, target, features)
    )
    training_data = labelled_pairs.select("id_case", "label", *features)
    return training.encode_with_folds(
        training_data, "id_case", features, ERROR_MODEL, keep=features
    )


def _train_error_model(
    spark: SparkSession,
    data_dir: str,
    target: str,
    store: ModelStore,
    reports: ReportStore,
) -> None:
    [(fit, predictions)] = training.fit_with_folds(
        _error_examples(spark, data_dir, target), TreeParams(), DataSplit("label")
    )
    model = fit.model
    pairs = checkpoint(
        predictions.select("id_case", "label", "fold", "prediction", *ERROR_FEATURES)
    )
    store.save(target, "error", model, pairs.drop(*ERROR_FEATURES))
    run_id = store.version(target, "error")
    pairs = pairs.withColumnRenamed("label", "actual").withColumn("run_id", lit(run_id))
    reports.publish(classifier_tables(pairs, "id_case", list(model.coder.edges)))


def sample_hard_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    count: int | None = None,
    policy_start: date = AS_OF,
    target: str = "arvix_price",
    seed: str = "hard-profiles",
) -> DataFrame:
    """Generate a full batch of profiles with a high expected price model error and write it to CSV.

    If ``models_dir`` is given, the error model is loaded from it without training. Otherwise the model is first
    trained, saved and evaluated, unless the output directory already contains one.
    """
    output_root = resolve_output_folder(spark, "profiles", output_dir)
    tables = TableCatalog(spark, data_dir)
    store = ModelStore(spark, models_dir or f"{output_root}/models")
    if models_dir is None and not store.has(target, "error"):
        _train_error_model(
            spark, data_dir, target, store, ReportStore(spark, f"{output_root}/reports")
        )
    model = store.load(target, "error")

    def score_profiles(candidates: DataFrame) -> DataFrame:
        return model.predict(
            candidates.withColumns(
                {
                    feature: col(source_col)
                    for feature, source_col in ERROR_FEATURES.items()
                }
            ),
            "score",
        )

    count = inputs.sampled_profiles(spark, data_dir).count() if count is None else count
    generator = profiles.ProfileGenerator(
        *(tables[name] for name in _PROFILE_TABLES), policy_start
    )
    batch = generator.draw_hardest(count, score_profiles, HARD_CASE_PERCENTILE, seed)
    published(batch, f"{output_root}/hard_profiles", "profiles.csv")
    return batch.select(
        "profile_id",
        "batch",
        "age",
        "postal_code",
        "bonus_malus",
        "car_make",
        "car_age",
        "car_trim_id",
        "vehicle_power",
        "score",
        "threshold",
    )


def select_hard_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "arvix_price",
) -> DataFrame:
    """Score real customers by the likelihood of a large price model error, and export the top scorers for crawling."""
    features = list(ERROR_FEATURES)
    model = _error_examples(spark, data_dir, target).fit("label")
    age_cols = {
        "contractor_age": years_since("contractor_birth_year", AS_OF),
        "vehicle_age": years_since("vehicle_make_year", AS_OF),
    }
    customers = (
        load_table(spark, data_dir, "broker_quotes")
        .withColumns(age_cols)
        .select("unique_id", *features)
        .distinct()
    )
    scored = flag_above_quantile(
        checkpoint(model.predict(customers, "score")),
        "score",
        HARD_CASE_PERCENTILE,
        "selected",
    )
    path = f"{resolve_output_folder(spark, 'profiles', output_dir)}/hard_profiles.csv"
    write_table(scored.where("selected").drop("selected"), path)
    return scored.select("unique_id", *age_cols, "score", "selected")


def vary_base_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variations: Sequence[Variation] | None = None,
) -> DataFrame:
    """Vary each sampled profile one attribute at a time (by default age, car age or deductible) and write to CSV."""
    variations = variations or [
        Variation.stepped("contractor_age", 19, 79, step=2),
        Variation.stepped("vehicle_age", 0, 10),
        Variation.observed(
            "deductible",
            load_table(spark, data_dir, "crawl_quotes"),
            DEDUCTIBLE_COLUMNS,
        ),
    ]
    base_profiles = inputs.sampled_profiles(spark, data_dir).withColumnRenamed(
        "id_case", "base_id"
    )
    crawl_cols = [
        "snapshot_name",
        "date_crawled",
        "base_profile",
        "varied_feature",
        *target_columns(base_profiles.columns),
    ]
    variants = profiles.vary_profile(base_profiles.drop(*crawl_cols), variations)
    write_table(
        variants,
        f"{resolve_output_folder(spark, 'profiles', output_dir)}/varied_profiles.csv",
    )
    return variants.select(
        "base_id",
        "variant",
        "varied",
        "contractor_age",
        "vehicle_age",
        *DEDUCTIBLE_COLUMNS,
        "postal_code",
        "vehicle_maker",
    )


def export_crawl_forms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template: Sequence[FormLine] = FORM_TEMPLATE,
) -> DataFrame:
    """Render the crawler's form-filling steps for every sampled profile and write them to CSV.

    There is no shuffle between rendering and writing, so each profile's steps stay together and in order.
    """
    forms = profiles.render_template(
        inputs.sampled_profiles(spark, data_dir), template, "id_case"
    )
    write_table(forms, f"{resolve_output_folder(spark, 'forms', output_dir)}/forms.csv")
    return forms


def draw_profile_attributes(
    spark: SparkSession, data_dir: str, seed: str = "attributes"
) -> DataFrame:
    """Sample an age, postal code and bonus-malus class for each broker enquiry from the population distributions."""
    tables = TableCatalog(spark, data_dir)
    enquiries = tables["broker_quotes"].select("unique_id").distinct()
    distributions = tables["profile_distributions"]
    return profiles.weighted_draw(
        enquiries,
        distributions,
        "unique_id",
        ["bonus_malus"],
        ["age", "postal_code"],
        seed,
    )


def match_catalogue_vehicle(
    spark: SparkSession, data_dir: str, seed: str = "vehicles"
) -> DataFrame:
    """Match each broker enquiry to a random catalogue trim of the same make, year and power band, if one exists."""
    tables = TableCatalog(spark, data_dir)
    cars = (
        tables["broker_quotes"]
        .select("unique_id", "vehicle_maker", "vehicle_make_year", "vehicle_power")
        .distinct()
    )
    catalogue = tables["vehicle_catalogue"]
    distributions = tables["profile_distributions"]
    matched = profiles.candidate_join(
        cars, catalogue, distributions, "unique_id", AS_OF, seed
    )
    return matched.select("unique_id", "band", "candidates", "car_trim_id", "kw")


def stratified_extract(
    spark: SparkSession, data_dir: str, seed: str = "what-if"
) -> DataFrame:
    """Sample a what-if portfolio of distinct site offers, stratified so every rare customer segment is represented."""
    offers = inputs.build_site_dataset(spark, data_dir).rows
    sampled = sampling.stratified_extract(
        offers, "id_case", inputs.what_if_strata(), seed
    )
    return sampled.withColumn("data_source", lit("extract"))


def postal_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known postal codes missing from each crawl snapshot and the unknown ones it contains."""
    tables = TableCatalog(spark, data_dir)
    return geography.coverage_gaps(
        tables["crawl_quotes"], tables["postal_areas"], "snapshot_name"
    )


def closest_trim_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of trims of the same model that are 5 kW apart and closest in list price."""
    return spreads.closest_trim_pairs(
        load_table(spark, data_dir, "vehicle_catalogue"), powers=range(30, 241, 5)
    )
