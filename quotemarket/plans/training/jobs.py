"""Jobs to train, score and explain competitor models. Models, trials and reports are saved under ``output_dir``."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemarket.datasets import casco
from quotemarket.datasets.roles import Dataset
from quotemarket.functions.columns import column
from quotemarket.market import INSURERS, TRAINING_END, price_columns
from quotemarket.models import baseline, explain, search, shapley, training
from quotemarket.models.coding import FeatureEncoder
from quotemarket.models.config import (
    ERROR_MODEL,
    VALIDATION_SHARE,
    ModelConfig,
    SearchSpace,
    TreeParams,
)
from quotemarket.models.early_stopping import grow_until_stalled
from quotemarket.models.examples import Examples
from quotemarket.models.leaderboard import Leaderboard
from quotemarket.models.report import report_saved_model
from quotemarket.models.scoring import Market, fit_competitors
from quotemarket.models.store import ModelStore
from quotemarket.models.training import LABEL_COLUMN
from quotemarket.operators.cleaning import any_negative
from quotemarket.operators.form_features import CLAIMS, FORM_FEATURES
from quotemarket.operators.ordering import drop_copies
from quotemarket.operators.predictions import OFFER_THRESHOLD, with_error_labels
from quotemarket.operators.reshape import fan_out
from quotemarket.operators.sampling import held_out
from quotemarket.plans import inputs
from quotemarket.session import run_concurrently
from quotemarket.sources.files import write_and_reload, write_table
from quotemarket.sources.reports import ReportStore
from quotemarket.sources.tables import load_table, create_small_dataframe
from quotemarket.sources.workspace import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)

# Site offer models are trained on quote form features only.
FORM_MODEL = ModelConfig("form_features", include=FORM_FEATURES)
TUNED_MODEL = replace(FORM_MODEL, name="tuned", search=SearchSpace(finalists=None))
MONOTONE_MODEL = replace(FORM_MODEL, name="monotone_claims", monotone={CLAIMS: 1})
ADDITIVE_MODEL = replace(FORM_MODEL, name="additive", multiplicative=False)
TREES_ONLY_MODEL = replace(ADDITIVE_MODEL, name="trees_alone", rating_table=False)

PRICE_TREE_PARAMS = TreeParams(
    learning_rate=0.149,
    max_depth=7,
    subsample=0.736,
    feature_share=0.996,
    loss="absolute",
    trees=1000,
    patience=300,
    stride=0.75,
)
PRESENCE_TREE_PARAMS = TreeParams(
    learning_rate=0.3,
    max_depth=6,
    subsample=1.0,
    loss="logistic",
    trees=100,
    patience=300,
)

# Strongly regularised tree-only models, which suit labels that follow a few deterministic rules.
REGULARISED_SEARCH = SearchSpace(
    subsample=(0.5, 1.0),
    feature_share=(0.5, 1.0),
    min_gain=(0.0, 1.0),
    l1=(40.0, 180.0),
    l2=(0.0, 1.0),
    trees=range(10, 1300, 100),
    loss=("squared",),
    table_penalty=(1.0,),
    patience=300,
    standard_first=False,
    watch_fold=True,
    finalists=None,
)

INTERACTION_MODEL = replace(
    TREES_ONLY_MODEL,
    name="interactions",
    include=(
        "contractor_age",
        CLAIMS,
        "density",
        "driver_experience",
        "vehicle_age",
        "vehicle_engine_size",
        "vehicle_planned_annual_mileage",
        "vehicle_power",
    ),
    monotone={CLAIMS: 1},
)

# Customer and vehicle features of a crawled casco quote.
CASCO_PROFILE = (
    "contractor_age",
    "licence_age",
    "postal_code",
    "bonus_malus_current",
    "vehicle_maker",
    "vehicle_fuel_type",
    "vehicle_age",
    "vehicle_power",
    "vehicle_engine_size",
    "vehicle_value",
)
CASCO_MODEL = ModelConfig(
    "casco_profile", include=(*CASCO_PROFILE, "bonus_malus_casco", *casco.FLAG_COLUMNS)
)


def _store(spark: SparkSession, folder: str, config: ModelConfig) -> ModelStore:
    return ModelStore(spark, f"{folder}/models/{config.name}")


def _load_labeled_offers(
    spark: SparkSession, data_dir: str, target: str, config: ModelConfig
) -> tuple[DataFrame, list[str]]:
    """Return the deduplicated site offers that have the target price, labelled with it, and the feature names."""
    dataset = inputs.build_site_dataset(spark, data_dir).load_features(target)
    features = config.select_features(dataset.roles.model)
    labeled_df = dataset.rows.withColumnRenamed(target, LABEL_COLUMN)
    return (
        training.deduplicate_quotes(labeled_df, "id_case", [LABEL_COLUMN, *features]),
        features,
    )


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "arvix_basic_price",
    config: ModelConfig = FORM_MODEL,
) -> DataFrame:
    """Train a competitor's price model net of known loadings and return each offer's out-of-fold prediction."""
    folder = resolve_output_folder(spark, "training", output_dir)
    dataset = inputs.build_site_dataset(spark, data_dir)
    factors_df = inputs.load_parking_factors(spark, data_dir)
    leaderboard = Leaderboard(spark, f"{folder}/leaderboard")
    result = training.train_price_model(
        dataset, target, config, _store(spark, folder, config), factors_df, leaderboard
    )
    return result.predictions.withColumnRenamed(LABEL_COLUMN, "target")


def train_presence_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "cendra_basic_price",
    config: ModelConfig = FORM_MODEL,
) -> DataFrame:
    """Train a classifier for whether a competitor makes an offer and return the out-of-fold probabilities."""
    store = _store(spark, resolve_output_folder(spark, "training", output_dir), config)
    result = training.train_presence_model(
        inputs.build_site_dataset(spark, data_dir), target, config, store
    )
    scores_df = result.predictions.withColumnRenamed("prediction", "score")
    return scores_df.withColumn("predicted", col("score") > OFFER_THRESHOLD)


def train_error_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "arvix_price",
    config: ModelConfig = ERROR_MODEL,
) -> DataFrame:
    """Train a classifier to identify the profiles on which the latest stored price model has its largest errors."""
    store = _store(spark, resolve_output_folder(spark, "training", output_dir), config)
    price_pairs_df = inputs.load_latest_price_pairs(
        spark, data_dir, target, CASCO_PROFILE
    )
    result = training.train_error_model(
        price_pairs_df, "id_case", CASCO_PROFILE, target, config, store
    )
    return result.predictions.withColumnRenamed("prediction", "score")


def tune_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "arvix_basic_price",
    trials: int = 20,
    extra_trials: int = 1,
) -> DataFrame:
    """Tune a price model's hyperparameters, resume the search from the stored trials, and save the best model."""
    store = _store(
        spark, resolve_output_folder(spark, "training", output_dir), TUNED_MODEL
    )
    dataset = inputs.build_site_dataset(spark, data_dir)
    model_key = (target, "price")
    examples = training.price_examples(dataset, target, TUNED_MODEL)
    training.search_hyperparameters(examples, store, model_key, trials)
    completed_trials = training.search_hyperparameters(
        examples, store, model_key, trials + extra_trials
    )
    training.refit(examples, store, model_key, search.best_params(completed_trials))
    return search.learning_curve(spark, completed_trials)


def search_regularised_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: Dataset | None = None,
    target: str = "cendra_basic_price",
    kind: str = "presence",
    space: SearchSpace = REGULARISED_SEARCH,
    trials: int = 20,
    models_dir: str | None = None,
) -> DataFrame:
    """Tune the size, sampling and regularisation of boosted trees and return the loss curve per trial and fold.

    The best model is saved with its metrics on a 10% holdout set excluded from the search. ``dataset`` defaults to the
    site offers' form features. ``kind="error"`` requires the ``models_dir`` of a price model trained on that dataset.
    """
    config = replace(
        TREES_ONLY_MODEL,
        name="regularised",
        search=space,
        include=None if dataset else FORM_FEATURES,
    )
    dataset = dataset or inputs.build_site_dataset(spark, data_dir)
    store = _store(spark, resolve_output_folder(spark, "training", output_dir), config)
    if kind == "error":
        price_pairs_df = training.load_prediction_pairs(
            dataset, target, ModelStore(spark, models_dir) if models_dir else store
        )
        examples = training.error_examples(
            price_pairs_df,
            dataset.roles.key,
            dataset.roles.for_target(target).model,
            config,
        )
    else:
        build_examples = {
            "price": training.price_examples,
            "presence": training.presence_examples,
        }[kind]
        examples = build_examples(dataset, target, config)
    completed_trials = training.search_hyperparameters(
        examples, store, (target, kind), trials
    )
    training.refit(
        examples, store, (target, kind), search.best_params(completed_trials)
    )
    return search.fold_curves(spark, completed_trials)


def train_with_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    price_target: str = "arvix_basic_price",
    presence_target: str = "cendra_basic_price",
    price_params: TreeParams = PRICE_TREE_PARAMS,
    presence_params: TreeParams = PRESENCE_TREE_PARAMS,
) -> DataFrame:
    """Train tree-only price and presence models with early stopping and return their losses per boosting iteration.

    Each model is saved at its best iteration, along with its training history.
    """
    store = _store(
        spark, resolve_output_folder(spark, "training", output_dir), TREES_ONLY_MODEL
    )
    labels = {
        "price": column(price_target),
        "presence": column(presence_target).isNotNull(),
    }
    offers_df = inputs.load_offers_with_features(spark, data_dir).withColumns(labels)
    quotes_df = training.deduplicate_quotes(
        offers_df, "id_case", [*labels, *FORM_FEATURES]
    )
    is_validation = held_out("id_case", VALIDATION_SHARE)
    encoder = FeatureEncoder.fit(quotes_df.where(~is_validation), FORM_FEATURES)
    examples = Examples.encode(
        quotes_df, encoder, TREES_ONLY_MODEL, ["id_case", *labels]
    )

    def train_and_save(kind: str, target: str, params: TreeParams) -> list[tuple]:
        result = grow_until_stalled(examples, kind, is_validation, params)
        history = [losses._asdict() for losses in result.history]
        store.save(
            target,
            kind,
            result.model,
            report={"tree_limit": params.trees, "history": history},
        )
        best_num_trees = result.model.params.trees
        return [
            (kind, num_trees, result.rows, *losses, num_trees == best_num_trees)
            for num_trees, *losses in result.history
        ]

    model_specs = ("price", price_target, price_params), (
        "presence",
        presence_target,
        presence_params,
    )
    price_history, presence_history = run_concurrently(
        spark, (partial(train_and_save, *spec) for spec in model_specs)
    )
    loss_schema = "train_loss double, validation_loss double, validation_rmse double"
    return create_small_dataframe(
        spark,
        price_history + presence_history,
        f"model string, trees int, n bigint, {loss_schema}, is_best boolean",
    )


def predict_competitor_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    insurers: Sequence[str] = INSURERS,
    with_presence: bool = True,
) -> DataFrame:
    """Train competitors' liability models on offers before ``TRAINING_END`` and score the rest with the saved models.

    Quotes with no negative predicted price are written with one price column per insurer.
    """
    folder = resolve_output_folder(spark, "predictions", output_dir)
    target_by_insurer = {
        insurer: price_columns("basic")[insurer] for insurer in insurers
    }
    store = _store(spark, folder, FORM_MODEL)
    targets = list(target_by_insurer.values())
    offers_df = inputs.build_site_dataset(spark, data_dir).rows
    factors_df = inputs.load_parking_factors(spark, data_dir)
    is_train = (col("crawling_date") < TRAINING_END).eqNullSafe(True)
    train_df = offers_df.where(is_train)
    fit_competitors(
        train_df,
        "id_case",
        FORM_FEATURES,
        targets,
        FORM_MODEL,
        store,
        factors_df,
        with_presence,
    )

    inference_df = drop_copies(
        offers_df.where(~is_train).select("id_case", *FORM_FEATURES), "id_case"
    )
    scored_df = Market.load(
        spark, store, targets, inference_df.columns, with_presence
    ).predict(inference_df, factors_df)
    scored_df = checkpoint(scored_df.drop(*FORM_FEATURES)).withColumn(
        "kept", ~any_negative(targets)
    )
    write_table(
        scored_df.where("kept").select("id_case", *targets),
        f"{folder}/predicted_prices.parquet",
    )
    suffixes = {
        "loading": "_multiplier",
        "net_price": "_net",
        "offer_score": "_offer_score",
        "price": "",
    }
    insurer_projections = (
        {
            "insurer": insurer,
            **{name: col(target + suffix) for name, suffix in suffixes.items()},
            "kept": col("kept"),
        }
        for insurer, target in target_by_insurer.items()
    )
    return fan_out(scored_df, ["id_case"], insurer_projections)


def train_monotone_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "arvix_basic_price",
    config: ModelConfig = MONOTONE_MODEL,
) -> DataFrame:
    """Train a price model that is non-decreasing in claim count and predict each offer's price for 0 to 5 claims."""
    offers_df, features = _load_labeled_offers(spark, data_dir, target, config)
    offers_df = offers_df.withColumn("held_out", held_out("id_case", VALIDATION_SHARE))
    encoder = FeatureEncoder.fit(offers_df.where("not held_out"), features)
    examples = Examples.encode(
        offers_df, encoder, config, ["id_case", CLAIMS, LABEL_COLUMN, "held_out"]
    )
    model = examples.where("not held_out").fit(LABEL_COLUMN)
    _store(spark, resolve_output_folder(spark, "training", output_dir), config).save(
        target, "price", model
    )

    curves_df = explain.with_curve(
        model, model.predict_coded(examples.rows), CLAIMS, range(6), "by_claims"
    )
    return curves_df.selectExpr(
        "id_case",
        f"{CLAIMS} as claims",
        f"{LABEL_COLUMN} as actual",
        "held_out",
        "prediction",
        "by_claims",
    )


def partial_dependence(
    spark: SparkSession, data_dir: str, target: str = "arvix_basic_price"
) -> DataFrame:
    """Compute a price model's partial dependence on power, engine size, claims, fuel type and parking place."""
    grid_features = [
        "vehicle_power",
        "vehicle_engine_size",
        CLAIMS,
        "vehicle_fuel_type",
        "vehicle_parking_place",
    ]
    offers_df, features = _load_labeled_offers(spark, data_dir, target, FORM_MODEL)
    fit_encoder = partial(FeatureEncoder.fit, offers_df, features)
    encoder, grids = run_concurrently(
        spark, [fit_encoder, partial(explain.feature_grids, offers_df, grid_features)]
    )
    examples = Examples.encode(offers_df, encoder, FORM_MODEL, [LABEL_COLUMN])
    return explain.partial_dependence(examples.fit(LABEL_COLUMN), examples.rows, grids)


def feature_importance(
    spark: SparkSession, data_dir: str, target: str = "arvix_basic_price"
) -> DataFrame:
    """Rank eight form features by their share of a tree model's gain, summing one-hot columns per source feature."""
    features = [
        "vehicle_power",
        "vehicle_make_year",
        "vehicle_planned_annual_mileage",
        "mtpl_first_purchase_year",
        CLAIMS,
        "vehicle_maker",
        "vehicle_fuel_type",
        "vehicle_parking_place",
    ]
    offers_df = load_table(spark, data_dir, "site_offers").where(
        "contractor_birth_date is not null"
    )
    quotes_df = training.deduplicate_quotes(
        offers_df.where(column(target).isNotNull()), "id_case", [target, *features]
    )
    return explain.importance_rollup(
        explain.input_importances(quotes_df, features, target, TreeParams())
    )


def _compute_attributions(
    spark: SparkSession, data_dir: str, folder: str, target: str
) -> tuple[DataFrame, DataFrame]:
    store = _store(spark, folder, ADDITIVE_MODEL)
    features = list(FORM_FEATURES)
    quotes_df = training.deduplicate_quotes(
        inputs.load_offers_with_features(spark, data_dir),
        "id_case",
        [target, *features],
    )
    encoder = FeatureEncoder.fit(quotes_df, features)
    examples = Examples.encode(quotes_df, encoder, ADDITIVE_MODEL, ["id_case", target])
    model = examples.fit(target)
    store.save(target, "price", model)

    attributions_df = shapley.attributions(model, examples.rows, "id_case")
    attributions_df = write_and_reload(
        attributions_df.withColumnRenamed("score", "prediction"),
        f"{folder}/attributions.parquet",
    )
    return attributions_df, write_and_reload(
        shapley.attribution_summary(attributions_df, features),
        f"{folder}/attribution_summary.parquet",
    )


def prediction_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "arvix_basic_price",
) -> DataFrame:
    """Decompose each predicted price into a base value and one exact Shapley value per feature, in currency units.

    A per-feature summary is written alongside the attributions; ``attribution_summary`` returns that instead.
    """
    return _compute_attributions(
        spark,
        data_dir,
        resolve_output_folder(spark, "attributions", output_dir),
        target,
    )[0]


def attribution_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "arvix_basic_price",
) -> DataFrame:
    """Rank a price model's features by mean absolute Shapley value."""
    return _compute_attributions(
        spark,
        data_dir,
        resolve_output_folder(spark, "attributions", output_dir),
        target,
    )[1]


def feature_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "arvix_basic_price",
    config: ModelConfig = INTERACTION_MODEL,
) -> DataFrame:
    """Compute exact pairwise Shapley interaction values for each priced quote, in currency units.

    The trees are constrained to be non-decreasing in claim count. The model is saved and reloaded before it is
    explained. Features are indexed in configuration order, numeric before categorical. Each pair's mean absolute
    interaction is written alongside the values.
    """
    folder = resolve_output_folder(spark, "interactions", output_dir)
    offers_df, features = _load_labeled_offers(spark, data_dir, target, config)
    examples = Examples.encode(
        offers_df,
        FeatureEncoder.fit(offers_df, features),
        config,
        ["id_case", LABEL_COLUMN],
    )
    _store(spark, folder, config).save(target, "price", examples.fit(LABEL_COLUMN))

    model = _store(spark, folder, config).load(target, "price")
    interactions_df = model.predict_coded(
        shapley.with_interactions(model, examples.rows)
    )
    interactions_df = explain.with_curve(
        model, interactions_df, CLAIMS, range(6), "by_claims"
    ).selectExpr(
        "id_case",
        f"{LABEL_COLUMN} as actual",
        "prediction",
        "base_value",
        "contributions",
        "interactions",
        "by_claims",
    )
    interactions_df = write_and_reload(
        interactions_df, f"{folder}/interactions.parquet"
    )
    write_table(
        shapley.interaction_summary(interactions_df, model.coder.features),
        f"{folder}/interaction_summary.parquet",
    )
    return interactions_df


def casco_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "arvix_price",
) -> DataFrame:
    """Train a casco price model net of all known loadings, publish its full report, and return the error overview.

    Training uses all crawled quotes after cleaning. Rows from one sweep are near-duplicates, so they share a fold.
    """
    folder = resolve_output_folder(spark, "training", output_dir)
    config = CASCO_MODEL
    dataset = inputs.build_crawl_dataset(spark, data_dir)
    store = _store(spark, folder, config)
    report_store = ReportStore(spark, f"{folder}/reports")
    training.train_price_model(
        dataset,
        target,
        config,
        store,
        checkpoint(inputs.loading_factors(spark, data_dir)),
    )
    return report_saved_model(dataset, target, "price", store, report_store)[
        "error_overview"
    ]


def one_rule_baseline(
    spark: SparkSession, data_dir: str, target: str = "arvix_price"
) -> DataFrame:
    """Fit a single-feature (OneR) baseline that predicts a price model's large errors, and log its holdout accuracy."""
    features = [
        "contractor_age",
        "vehicle_age",
        "vehicle_power",
        "vehicle_value",
        "bonus_malus_current",
        "vehicle_maker",
    ]
    errors_df = with_error_labels(
        inputs.load_latest_price_pairs(spark, data_dir, target, features)
    )

    def log_holdout_accuracy() -> None:
        for rule in (
            baseline.one_rule_baseline(errors_df, features, held_out("id_case", 0.2))
            .where("chosen")
            .collect()
        ):
            logger.info(
                "A rule on %s is right for %s of unseen quotes",
                rule["feature"],
                rule["test_accuracy"],
            )

    rules_df, _ = run_concurrently(
        spark,
        [
            partial(baseline.one_rule_baseline, errors_df, features),
            log_holdout_accuracy,
        ],
    )
    return rules_df.drop("test_accuracy")
