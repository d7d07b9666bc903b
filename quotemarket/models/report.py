"""Table definitions for model reports. Each table is a callable, so the report store can compute them concurrently."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotemarket.datasets.roles import Dataset
from quotemarket.models import explain, search, shapley
from quotemarket.models.store import ModelStore
from quotemarket.models.training import load_prediction_pairs
from quotemarket.operators import classification_metrics as classification
from quotemarket.operators import regression_metrics as regression
from quotemarket.operators.profiling import describe_features, value_distribution
from quotemarket.sources.reports import ReportStore
from quotemarket.sources.workspace import checkpoint

ReportTables = dict[str, Callable[[], DataFrame]]

RUN_KEY = ("run_id",)

# Nominal features whose cardinality is too high for a readable partial dependence curve.
FEATURES_WITHOUT_CURVE = (
    "vehicle_maker",
    "vehicle_model",
    "county",
    "date_crawled",
    "vehicle_list_code",
)


def price_tables(
    pairs_df: DataFrame, key: str, numeric: Sequence[str], categorical: Sequence[str]
) -> ReportTables:
    """Return the error tables for price models, given checkpointed actual/prediction pairs with a ``run_id``."""
    tables = {
        "data_overview": partial(
            describe_features, pairs_df, ["actual", "prediction", *numeric], RUN_KEY
        ),
        "error_overview": partial(regression.error_metrics, pairs_df, RUN_KEY),
        "error_quantiles": partial(regression.error_quantiles, pairs_df, RUN_KEY),
        "error_histogram": partial(regression.error_histogram, pairs_df, RUN_KEY),
        "largest_errors": partial(regression.largest_errors, pairs_df, RUN_KEY, key),
    }
    if numeric:
        tables["errors_by_quantile"] = partial(
            regression.calibration_numeric, pairs_df, RUN_KEY, numeric
        )
    if categorical:
        tables["errors_by_category"] = partial(
            regression.calibration_category, pairs_df, RUN_KEY, categorical
        )
    return tables


def probability_tables(score_levels_df: DataFrame) -> ReportTables:
    """Return the evaluation tables for presence and error models, given their ``score_levels`` by ``run_id``."""
    metrics_df = checkpoint(classification.binary_metrics(score_levels_df, RUN_KEY))
    return {
        "metrics": lambda: metrics_df,
        "confusion_matrix": partial(
            classification.confusion_matrix, metrics_df, RUN_KEY
        ),
        "roc_curve": partial(classification.roc_curve, score_levels_df, RUN_KEY),
        "score_distribution": partial(
            classification.score_distribution, score_levels_df, RUN_KEY
        ),
    }


def classifier_tables(
    pairs_df: DataFrame, key: str, numeric: Sequence[str]
) -> ReportTables:
    """Return ``probability_tables``, a data overview and the largest errors for pairs with a boolean ``actual``."""
    scored_df = pairs_df.withColumnsRenamed(
        {"actual": "positive", "prediction": "score"}
    )
    numeric_pairs_df = pairs_df.withColumn("actual", col("actual").cast("double"))
    return {
        "data_overview": partial(
            describe_features,
            numeric_pairs_df,
            ["actual", "prediction", *numeric],
            RUN_KEY,
        ),
        "largest_errors": partial(
            regression.largest_errors, numeric_pairs_df, RUN_KEY, key
        ),
        **probability_tables(classification.score_levels(scored_df, RUN_KEY)),
    }


def report_saved_model(
    dataset: Dataset,
    target: str,
    kind: str,
    store: ModelStore,
    report_store: ReportStore,
    features_without_curve: Sequence[str] = FEATURES_WITHOUT_CURVE,
) -> dict[str, DataFrame]:
    """Publish the full report for a saved model, using its version number as ``run_id``, and return the tables.

    The report covers out-of-fold errors, the hyperparameter search, feature distributions and model explanations.
    """
    model = store.load(target, kind)
    key = dataset.roles.key
    run_id = store.version(target, kind)
    encoder = model.coder
    run_col = lit(run_id).cast("bigint")
    encoded_df = checkpoint(
        encoder.encode(load_prediction_pairs(dataset, target, store, kind)).withColumn(
            "run_id", run_col
        )
    )
    pairs_df = encoded_df.drop(*encoder.columns)
    if model.scale == "chance":
        tables = classifier_tables(pairs_df, key, list(encoder.edges))
    else:
        tables = price_tables(
            pairs_df, key, list(encoder.edges), list(encoder.categories)
        )
        tables["quantile_comparison"] = partial(regression.qq_table, pairs_df, RUN_KEY)
        tables["errors_by_price"] = partial(
            regression.calibration_by_price, pairs_df, RUN_KEY
        )

    def compute_partial_dependence() -> DataFrame:
        curve_features = [
            name
            for name in encoder.features
            if name not in {*features_without_curve, *encoder.open_ended}
        ]
        return explain.partial_dependence(
            model, encoded_df, explain.feature_grids(pairs_df, curve_features)
        )

    def compute_attribution_summary() -> DataFrame:
        attributions_df = shapley.attributions(model, encoded_df, key)
        return shapley.attribution_summary(attributions_df, encoder.features)

    def with_run_id(build_table: Callable[[], DataFrame]) -> DataFrame:
        return build_table().withColumn("run_id", run_col)

    model_tables = {
        "learning_curve": partial(
            search.learning_curve,
            encoded_df.sparkSession,
            store.trials(target, kind).read(),
        ),
        "feature_distributions": partial(
            value_distribution, pairs_df, encoder.features
        ),
        "partial_dependence": compute_partial_dependence,
        "attribution_summary": compute_attribution_summary,
    }
    tables |= {
        name: partial(with_run_id, build_table)
        for name, build_table in model_tables.items()
    }
    return report_store.publish(tables)
