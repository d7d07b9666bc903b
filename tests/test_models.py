"""Tests for model training and prediction on a synthetic tariff with known pricing rules."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from quotemarket.models import search
from quotemarket.models.baseline import one_rule_baseline
from quotemarket.models.coding import LEVELS_COLUMN, FeatureEncoder
from quotemarket.models.config import ModelConfig, SearchSpace, TreeParams
from quotemarket.models.examples import Examples
from quotemarket.models.store import ModelStore
from quotemarket.models.training import cross_validate
from quotemarket.sources.tables import create_small_dataframe

FEATURES = ["age", "claims", "fuel"]
CONFIG = ModelConfig(multiplicative=False)
PARAMS = TreeParams(
    learning_rate=0.3, max_depth=3, subsample=1.0, min_leaf_weight=20, l2=0.0, trees=100
)


@pytest.fixture(scope="module")
def quotes(spark):
    rng, num_rows = np.random.default_rng(2), 3000
    age = rng.integers(18, 40, num_rows)
    claims = rng.integers(0, 4, num_rows)
    fuel = rng.choice(["gas", "diesel", "petrol"], num_rows)
    price = (
        500
        + 300 * (age < 25) * (1 + (fuel == "gas"))
        + np.array([0, 120, 80, 200])[claims]
    )
    columns = {
        "id": range(num_rows),
        "age": age,
        "claims": claims,
        "fuel": fuel,
        "label": price.astype(float),
    }
    return spark.createDataFrame(pd.DataFrame(columns)).withColumn(
        "fold", col("id") % 4
    )


@pytest.fixture(scope="module")
def examples(quotes):
    return Examples.encode(
        quotes, FeatureEncoder.fit(quotes, FEATURES), CONFIG, quotes.columns
    )


@pytest.fixture(scope="module")
def model(examples):
    return examples.fit("label", PARAMS)


@pytest.fixture(scope="module")
def store(spark, model, tmp_path_factory):
    model_store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    model_store.save("a(x/y)_price", "price", model, report={"note": 1})
    return model_store


def test_select_features_applies_and_validates_include_and_exclude(caplog):
    assert ModelConfig(include=["b"]).select_features(["a", "b"]) == ["b"]
    assert (
        ModelConfig(exclude=["b", "z"]).select_features(["a", "b"]) == ["a"]
        and "['z']" in caplog.text
    )
    with pytest.raises(ValueError, match="not both"):
        ModelConfig(include=["a"], exclude=[])
    for config in (
        ModelConfig(include=["z"]),
        ModelConfig(exclude=["a"], monotone={"a": 1}),
    ):
        with pytest.raises(ValueError, match="absent"):
            config.select_features(["a", "b"])


def test_trees_learn_interaction_missed_by_rating_table(examples, model):
    rating_table_loss = search.mean_loss(replace(model, trees=None), examples, "label")
    assert search.mean_loss(model, examples, "label") < 5 < 40 < rating_table_loss


def fit_test_model(spark, columns, features, params=PARAMS, config=CONFIG):
    df = spark.createDataFrame(pd.DataFrame(columns))
    examples = Examples.encode(df, FeatureEncoder.fit(df, features), config, df.columns)
    return examples, examples.fit("label", params)


def test_high_cardinality_feature_fits_each_category_and_treats_unseen_as_missing(
    spark,
):
    prices = {f"county {i}é": 400.0 + 5 * (i * 7 % 300) for i in range(300)}
    columns = {"county": [*prices] * 20, "label": [*prices.values()] * 20}
    _, model = fit_test_model(
        spark, columns, ["county"], config=replace(CONFIG, credibility=0.01)
    )
    input_df = create_small_dataframe(
        spark, [(name,) for name in (*prices, "unseen", None)], "county string"
    )
    predictions = dict(model.predict(input_df).collect())
    assert predictions.pop("unseen") == predictions.pop(None)
    assert predictions == pytest.approx(prices, abs=2)


def test_encoder_assigns_distinct_levels_to_rare_counts_and_flags(spark):
    df = spark.range(5000).selectExpr(
        "if(id < 8, id, 0) as claims", "id = 0 as flag", "id * 1.5 as worth"
    )
    encoder = FeatureEncoder.fit(df, df.columns)
    assert encoder.levels("claims", range(8)) == list(range(1, 9)) and encoder.levels(
        "flag", [False, True]
    ) == [1, 2]
    assert any(abs(edge - 3750) < 5 for edge in encoder.edges["worth"])


def test_fits_trees_on_100_rows_and_records_tree_count(examples):
    small_model = examples.where("id < 100").fit(
        "label", replace(PARAMS, min_leaf_weight=3)
    )
    assert small_model.params.trees == len(small_model.trees) > 0
    assert search.mean_loss(small_model, examples, "label") < search.mean_loss(
        replace(small_model, trees=None), examples, "label"
    )


@pytest.mark.parametrize("loss", ["squared", "absolute"])
def test_boosting_reduces_loss_until_early_stopping(spark, loss):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-10, 11, (2, 3000))
    columns = {"a": a, "b": b, "label": 500.0 + a * b + rng.normal(0, 15, 3000)}
    examples, early_stopped_model = fit_test_model(
        spark, columns, ["a", "b"], replace(PARAMS, loss=loss)
    )
    two_tree_model = examples.fit("label", replace(PARAMS, loss=loss, trees=2))
    assert 2 < early_stopped_model.params.trees < 100
    assert search.mean_loss(
        early_stopped_model, examples, "label"
    ) < 0.95 * search.mean_loss(two_tree_model, examples, "label")


def test_predicted_probabilities_are_calibrated_and_do_not_saturate(spark):
    rng = np.random.default_rng(4)
    a, b = rng.integers(-4, 5, (2, 6000))
    probability = 1 / (1 + np.exp(-a - b))
    columns = {
        "a": a,
        "b": b,
        "chance": probability,
        "label": rng.random(6000) < probability,
    }
    examples, model = fit_test_model(spark, columns, ["a", "b"])
    predictions = (
        model.predict_coded(examples.rows).select("chance", "prediction").toPandas()
    )
    assert (predictions["chance"] - predictions["prediction"]).abs().mean() < 0.03
    assert predictions.query("prediction > 0.995")["prediction"].nunique() > 1


def test_unseen_missing_and_extreme_values_get_finite_prices(spark, model):
    rows = [
        (30.0, 1, "steam"),
        (30.0, 1, None),
        (None, None, "gas"),
        (float("nan"), None, "gas"),
        (1e308, -9, "gas"),
    ]
    edge_cases_df = create_small_dataframe(
        spark, rows, "age double, claims int, fuel string"
    )
    prices = [row.prediction for row in model.predict(edge_cases_df).collect()]
    assert prices[0] == prices[1] and prices[2] == prices[3]
    assert all(500 <= price <= 1300 for price in prices[:4])
    # Out-of-range values are clipped to the training range: here, the maximum age and zero claims.
    assert prices[4] == pytest.approx(500, abs=0.5)


@pytest.mark.parametrize(("rows", "price"), [("false", 0.0), ("label = 500", 500.0)])
def test_model_is_constant_for_empty_data_or_constant_labels(examples, rows, price):
    constant_model = examples.where(rows).fit("label", PARAMS)
    assert {
        row.prediction for row in constant_model.predict_coded(examples.rows).collect()
    } == {price}


def test_out_of_fold_predictions_have_no_label_leakage(examples):
    outlier_examples = replace(
        examples,
        rows=examples.rows.withColumn("label", expr("if(fold = 2, 1e6, label)")),
    )
    max_by_fold = dict(
        cross_validate(outlier_examples, PARAMS)
        .groupBy("fold")
        .max("prediction")
        .collect()
    )
    assert max_by_fold[2] == pytest.approx(1300, abs=2) and 10_000 < min(
        max_by_fold[0], max_by_fold[1], max_by_fold[3]
    )


def test_resumed_search_runs_only_missing_trials(spark, examples, tmp_path):
    trial_log = search.TrialLog(spark, str(tmp_path))
    trial_log.add(existing_trial := search.Trial(2, 1, SearchSpace().trial(2), 0.0))
    trials = search.tune_model(examples, "label", trial_log, 2)
    assert [(trial.number, trial.session) for trial in trials] == [
        (1, 2),
        (2, 1),
    ] and trials[1] == existing_trial
    assert search.best_params(trials) == existing_trial.params
    assert search.tune_model(examples, "label", trial_log, 2) == trials


def test_only_best_screening_trials_get_full_tree_budget(spark, examples, tmp_path):
    space = SearchSpace(
        learning_rate=(0.2, 0.3),
        max_depth=(3,),
        trees=(15,),
        standard_first=False,
        heat=0.6,
    )
    tuning_examples = replace(examples, config=replace(CONFIG, search=space))
    trials = search.tune_model(
        tuning_examples, "label", search.TrialLog(spark, str(tmp_path)), 5
    )
    promoted, pruned = (
        [trial for trial in trials if trial.params.trees == limit] for limit in (15, 3)
    )
    assert (len(promoted), len(pruned)) == (2, 3) and search.best_trial(
        trials
    ) in promoted
    assert max(np.mean(trial.curves, axis=0)[3] for trial in promoted) <= min(
        trial.loss for trial in pruned
    )


def test_trial_hyperparameters_are_unique_and_in_range():
    trial_params = [SearchSpace().trial(number) for number in range(1, 200)]
    assert len(set(trial_params)) == len(trial_params)
    assert all(
        0.01 <= p.learning_rate <= 0.3
        and 2 <= p.max_depth <= 10
        and 0.1 <= p.subsample <= 1
        for p in trial_params
    )


@pytest.fixture(scope="module")
def worths(examples, model):
    """Return (id, prediction, value function) for 40 rows.

    The value function gives the expected prediction when only a subset of features is known.
    """
    rows = (
        model.predict_coded(examples.rows)
        .select("id", LEVELS_COLUMN, "prediction")
        .collect()
    )
    trees = model.trees
    factor_means = [
        np.mean([table[row[LEVELS_COLUMN][i]] for row in rows])
        for i, table in enumerate(model.factors)
    ]

    def compute_expected_prediction(levels, known_features):
        def evaluate_subtree(node):
            feature_index = trees.feature[node]
            left = trees.left[node]
            if left == node:
                return trees.value[node]
            if feature_index in known_features:
                return evaluate_subtree(
                    left
                    + (
                        model.bins[feature_index][levels[feature_index]]
                        > trees.threshold[node]
                    )
                )
            return (
                sum(
                    evaluate_subtree(child) * trees.cover[child]
                    for child in (left, left + 1)
                )
                / trees.cover[node]
            )

        factor_sum = sum(
            table[levels[i]] if i in known_features else factor_means[i]
            for i, table in enumerate(model.factors)
        )
        return model.intercept + factor_sum + sum(map(evaluate_subtree, trees.roots))

    return [
        (key, prediction, partial(compute_expected_prediction, levels))
        for key, levels, prediction in rows[:40]
    ]


def test_one_rule_baseline_groups_by_quartile_value_or_null(spark):
    rows = [(float(n), n % 3, None if n < 2 else "x", n >= 6) for n in range(8)]
    df = create_small_dataframe(
        spark, rows, "many double, few int, text string, label boolean"
    )
    rules = {
        row.feature: row[1:5]
        for row in one_rule_baseline(df, ["few", "text", "many"]).collect()
    }
    assert rules == {
        "many": (4, 0, 1.0, True),
        "few": (3, 2, 0.75, False),
        "text": (2, 2, 0.75, False),
    }
