"""Test gradient boosting against in-memory reference implementations. All tariffs are synthetic."""

from dataclasses import replace
from itertools import product
from operator import methodcaller
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from quotemarket.models import (
    blocks,
    boosting,
    histograms,
    logistic_tables,
    losses,
    search,
)
from quotemarket.models.coding import LEVELS_COLUMN, FeatureEncoder
from quotemarket.models.config import ModelConfig, TreeParams
from quotemarket.models.examples import Examples, FitSpec, DataSplit
from quotemarket.models.training import LABEL_COLUMN, deduplicate_quotes, price_examples
from quotemarket.models.trees import LEAF, Forest
from quotemarket.plans.inputs import build_site_dataset
from quotemarket.plans.training.jobs import FORM_MODEL
from quotemarket.sources.workspace import checkpoint, get_shared_folder
from tests.support import list_checkpoint_folders

RATING_TABLE_CONFIG = ModelConfig(multiplicative=False)
TREES_ONLY_CONFIG = replace(RATING_TABLE_CONFIG, rating_table=False)
PRESENCE_ROWS = DataSplit("offered", "fold > 0", watched="fold = 0")


@pytest.fixture(scope="module")
def examples(spark):
    rng, num_rows = np.random.default_rng(1), 6000
    a, b, c = rng.integers(0, 9, (3, num_rows))
    columns = {
        "id": range(num_rows),
        "fold": np.arange(num_rows) % 4,
        "a": a,
        "b": b,
        "c": c,
        "offered": rng.random(num_rows)
        < 1 / (1 + np.exp(-(a - 4) * (b - 4) / 3 - c / 8)),
        "noise": rng.random(num_rows) < 0.25,
        "price": 500.0
        + 5 * a * b
        - 60 * (a == 5)
        - 9 * c
        + rng.normal(0, 10, num_rows),
        "skewed": 100.0 * (a > 3) + rng.exponential(50, num_rows),
    }
    df = spark.createDataFrame(pd.DataFrame(columns))
    return Examples.encode(
        df, FeatureEncoder.fit(df, ["a", "b", "c"]), TREES_ONLY_CONFIG, df.columns
    )


def collect_training_arrays(examples, condition, label_col):
    pdf = examples.rows.where(condition).select(LEVELS_COLUMN, label_col).toPandas()
    return np.stack(pdf[LEVELS_COLUMN]).astype(np.uint8), pdf[label_col].to_numpy(float)


def generate_random_trees(rng, depths, num_features, num_bins):
    """Generate perfect binary trees of the given depths with random splits, leaf values and covers."""
    trees = []
    for depth in depths:
        tree = Forest.unsplit(2 ** (depth + 1) - 1)
        internal_nodes = np.arange(2**depth - 1)
        tree.left[internal_nodes], tree.feature[internal_nodes] = (
            2 * internal_nodes + 1,
            rng.integers(0, num_features, len(internal_nodes)),
        )
        tree.threshold[internal_nodes], tree.value[len(internal_nodes) :] = (
            rng.integers(0, num_bins, len(internal_nodes)),
            rng.random(2**depth),
        )
        tree.cover[:] = 1 + rng.random(len(tree.left))
        for node in internal_nodes[::-1]:
            tree.cover[node] = tree.cover[2 * node + 1] + tree.cover[2 * node + 2]
        trees.append(replace(tree, roots=tree.roots[:1]))
    return Forest.joined(trees)


def compute_leaf_value_and_gain(gradients, hessians, params):
    """Return the regularised leaf value and its loss reduction."""
    thresholded_sum = np.sign(gradients.sum()) * max(
        abs(gradients.sum()) - params.l1, 0
    )
    return (
        -thresholded_sum / (hessians.sum() + params.l2),
        thresholded_sum**2 / (hessians.sum() + params.l2) / 2,
    )


def reference_tree_predictions(bins, gradients, hessians, params, depth):
    """Return per-row predictions from a tree grown by exhaustive split search."""
    leaf_value, parent_gain = compute_leaf_value_and_gain(gradients, hessians, params)
    best_split = (params.min_gain, ())
    predictions = np.full(len(bins), params.learning_rate * leaf_value)
    for feature, threshold in product(
        range(bins.shape[1] if depth else 0), range(bins.max())
    ):
        child_masks = bins[:, feature] <= threshold, bins[:, feature] > threshold
        if min(hessians[mask].sum() for mask in child_masks) >= params.min_leaf_weight:
            gain = (
                sum(
                    compute_leaf_value_and_gain(
                        gradients[mask], hessians[mask], params
                    )[1]
                    for mask in child_masks
                )
                - parent_gain
            )
            best_split = max(
                best_split, (gain, child_masks), key=lambda split: split[0]
            )
    for mask in best_split[1]:
        predictions[mask] = reference_tree_predictions(
            bins[mask], gradients[mask], hessians[mask], params, depth - 1
        )
    return predictions


def test_splits_and_leaf_values_match_reference_boosting(examples):
    base_params = TreeParams(
        0.3,
        subsample=1.0,
        patience=99,
        min_leaf_weight=25,
        min_gain=0.7,
        l1=6.0,
        l2=2.0,
        stride=0,
    )
    param_grid = [
        replace(base_params, max_depth=depth, trees=num_trees)
        for depth, num_trees in ((1, 6), (4, 1), (4, 14))
    ]
    bins, labels = collect_training_arrays(examples, PRESENCE_ROWS.seen, "offered")
    for params, fit in zip(
        param_grid,
        examples.fit_all(
            [FitSpec(PRESENCE_ROWS, tree_params) for tree_params in param_grid]
        ),
        strict=True,
    ):
        scores = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
        trees = fit.model.trees
        assert len(trees) > params.trees // 2
        for tree_index, leaves in enumerate(trees.leaves(bins)):
            probabilities = 1 / (1 + np.exp(-scores))
            gradients = probabilities - labels
            hessians = probabilities * (1 - probabilities)
            # Later deep trees choose splits while earlier trees are still growing, so only their leaf values are exact.
            if tree_index == 0 or params.max_depth == 1:
                expected = reference_tree_predictions(
                    bins, gradients, hessians, params, params.max_depth
                )
                assert trees.value[leaves] == pytest.approx(expected, abs=1e-6)
            for leaf in set(leaves):
                leaf_value, _ = compute_leaf_value_and_gain(
                    gradients[leaves == leaf], hessians[leaves == leaf], params
                )
                assert trees.value[leaf] == pytest.approx(0.3 * leaf_value, abs=1e-6)
            scores += trees.value[leaves]
            loss = np.mean(np.logaddexp(0, scores) - labels * scores)
            assert fit.history[tree_index + 1].taught_loss == pytest.approx(loss)


def test_model_is_invariant_to_partitioning_aggregation_and_checkpointing(
    examples, monkeypatch
):
    params = TreeParams(trees=12, max_depth=3, subsample=0.6, feature_share=0.7)
    specs = [
        FitSpec(PRESENCE_ROWS, params),
        FitSpec(DataSplit("price"), replace(params, loss="absolute")),
    ]
    expected = examples.fit_all(specs)
    for name, value in {
        "ROWS_PER_TASK": (1200, 1200),
        "BLOCK_ROWS": 1,
        "COLLECTED_BYTES": 0,
        "FAN_IN": 3,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    for name, value in {"STORE_TREES": 1, "STORE_SCORES": 0, "PASS_BYTES": 1}.items():
        monkeypatch.setattr(boosting, name, value)
    conf = examples.rows.sparkSession.conf
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf.set(batch_size_key, "500")
    try:
        actual = examples.fit_all(specs)
    finally:
        conf.unset(batch_size_key)
    for actual_fit, expected_fit in zip(actual, expected, strict=True):
        assert len(
            actual_fit.model.trees
        ) == 12 and actual_fit.model.trees.value == pytest.approx(
            expected_fit.model.trees.value, abs=1e-4
        )


def test_each_tree_subsamples_rows_and_features(examples):
    params = TreeParams(0.02, trees=40, subsample=0.3, feature_share=0.34)
    trees = examples.fit_all([FitSpec(DataSplit("price", watched="true"), params)])[
        0
    ].model.trees
    assert (
        trees.cover[trees.roots] == pytest.approx([1800] * 40, rel=0.1)
        and len(set(trees.cover[trees.roots])) > 20
    )
    splits = trees.to_table().to_pandas().query(f"threshold < {LEAF}")
    assert set(splits.groupby("tree")["feature"].nunique()) == {1} and set(
        splits["feature"]
    ) == {0, 1, 2}


def test_trees_learn_interactions_without_underperforming_rating_table(examples):
    specs = [
        FitSpec(DataSplit(label, "fold > 0", "fold = 0"), TreeParams(0.05))
        for label in ("offered", "noise")
    ]
    interaction_fit, noise_fit = replace(examples, config=RATING_TABLE_CONFIG).fit_all(
        specs
    )
    test_losses = [metrics.tested_loss for metrics in interaction_fit.history[:60:10]]
    assert (
        interaction_fit.model.params.trees > 50
        and (np.diff(test_losses) < 0).all()
        and interaction_fit.tested_loss < 0.75 * test_losses[0]
    )
    for fit in (interaction_fit, noise_fit):
        validation_losses = [metrics.watched_loss for metrics in fit.history]
        assert (
            fit.model.params.trees
            == np.argmin(validation_losses)
            == len(validation_losses) - 1 - TreeParams.patience
        )
    assert (
        noise_fit.model.params.trees < 20
        and noise_fit.tested_loss < 1.005 * noise_fit.history[0].tested_loss
    )


def test_absolute_loss_fits_median_and_squared_loss_fits_mean(examples):
    params = TreeParams(
        0.3, max_depth=1, subsample=1.0, trees=25, patience=25, min_leaf_weight=1000
    )
    specs = [
        FitSpec(DataSplit("skewed", watched="true"), replace(params, loss="absolute"))
    ]
    specs.append(FitSpec(specs[0].rows, params, "rmse"))
    for fit, statistic in zip(
        examples.fit_all(specs), (np.median, np.mean), strict=True
    ):
        predictions = (
            fit.model.predict_coded(examples.rows)
            .where("a > 3")
            .select("skewed", "prediction")
            .toPandas()
        )
        assert predictions["prediction"].mean() == pytest.approx(
            statistic(predictions["skewed"]), abs=1.5
        )


def test_fits_ridge_tables_for_all_folds_and_penalties_in_one_pass(
    examples, monkeypatch
):
    passes = []
    original_summed = blocks.RowBlocks.summed
    monkeypatch.setattr(
        blocks.RowBlocks,
        "summed",
        lambda *args: passes.append(args) or original_summed(*args),
    )
    param_grid = [TreeParams(trees=0, table_penalty=penalty) for penalty in (1, 200)]
    specs = [
        FitSpec(split, params)
        for split in search.fold_splits("price")
        for params in param_grid
    ]
    fits = replace(examples, config=RATING_TABLE_CONFIG).fit_all(specs)
    # One pass aggregates the moments and a second evaluates the fitted tables.
    assert len(passes) == 2
    for (split, params, _), fit in zip(specs, fits, strict=True):
        levels, labels = collect_training_arrays(examples, split.seen, "price")
        design = np.hstack(
            [np.ones((len(labels), 1)), *(np.eye(10)[column] for column in levels.T)]
        )
        penalties = np.diag(
            [0] + [RATING_TABLE_CONFIG.credibility * params.table_penalty] * 30
        )
        expected = np.linalg.solve(design.T @ design + penalties, design.T @ labels)
        assert [fit.model.intercept, *np.ravel(fit.model.factors)] == pytest.approx(
            expected.tolist(), abs=1e-6
        )


def reference_newton_probabilities(levels, labels, penalty):
    """Return per-row probabilities from ridge logistic regression, using Newton's method on the full design matrix."""
    design = np.hstack(
        [np.ones((len(labels), 1)), *(np.eye(10)[column] for column in levels.T)]
    )
    ridge = np.diag([0] + [penalty * labels.var()] * 30)
    coefficients = np.zeros(31)
    for _ in range(40):
        probabilities = losses.sigmoid(design @ coefficients)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + ridge
        coefficients -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + ridge @ coefficients
        )
    return losses.sigmoid(design @ coefficients)


def test_fits_logistic_tables_for_all_folds_and_penalties_in_shared_passes(
    examples, monkeypatch
):
    passes = []
    original_summed = blocks.RowBlocks.summed
    monkeypatch.setattr(
        blocks.RowBlocks,
        "summed",
        lambda *args: passes.append(args) or original_summed(*args),
    )
    monkeypatch.setattr(logistic_tables, "TOLERANCE", 1e-10)
    # The `ruled` label is perfectly separable, so only regularisation keeps its coefficients finite.
    separable_examples = replace(
        examples,
        rows=examples.rows.selectExpr("*", "a + b < 15 as ruled"),
        config=RATING_TABLE_CONFIG,
    )
    param_grid = [TreeParams(trees=0, table_penalty=penalty) for penalty in (0.2, 30)]
    splits = [*search.fold_splits("offered"), *search.fold_splits("ruled")]
    specs = [FitSpec(split, params) for split in splits for params in param_grid]
    fits = separable_examples.fit_all(specs)
    assert len(passes) < 4 * len(specs)
    for (split, params, _), fit in zip(specs, fits, strict=True):
        levels, labels = collect_training_arrays(
            separable_examples, split.seen, split.label
        )
        scores = fit.model.intercept + sum(map(np.take, fit.model.factors, levels.T))
        expected = reference_newton_probabilities(
            levels, labels, RATING_TABLE_CONFIG.credibility * params.table_penalty
        )
        assert np.abs(losses.sigmoid(scores) - expected).max() < 1e-3


def test_single_class_or_empty_training_set_fits_intercept_only_table(examples):
    specs = [
        FitSpec(DataSplit("offered", condition), TreeParams(trees=0))
        for condition in ("offered", "not offered", "false")
    ]
    models = [
        fit.model
        for fit in replace(examples, config=RATING_TABLE_CONFIG).fit_all(specs)
    ]
    assert [np.sign(model.intercept) for model in models] == [1, -1, 0]
    assert not np.any([model.factors for model in models])


def test_learning_rate_affects_loss_on_site_offers(spark, data_dir):
    offers = price_examples(
        build_site_dataset(spark, data_dir), "arvix_basic_price", FORM_MODEL
    )
    low_rate_fit, high_rate_fit = offers.fit_all(
        [
            FitSpec(search.fold_splits(LABEL_COLUMN)[0], TreeParams(rate))
            for rate in (0.1, 0.3)
        ]
    )
    assert (
        low_rate_fit.tested_loss != high_rate_fit.tested_loss
        and low_rate_fit.model.params.trees > 3
    )
    assert low_rate_fit.tested_loss < low_rate_fit.history[0].tested_loss


def test_binned_pr_auc_approximates_exact_value():
    rng = np.random.default_rng(2)
    scores = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < losses.sigmoid(scores)).astype(float)
    ranked_labels = labels[np.argsort(-scores)]
    exact_auc = (
        (ranked_labels.cumsum() / np.arange(1, 5001))
        @ ranked_labels
        / ranked_labels.sum()
    )
    assert losses.precision_recall_area(
        losses.rank_counts(scores, labels)
    ) == pytest.approx(exact_auc, abs=0.002)


def test_fit_keeps_only_latest_scores_and_cleans_up_checkpoints(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(boosting, "STORE_TREES", 0)
    monkeypatch.setattr(boosting, "STORE_SCORES", 0)
    initial_checkpoints = list_checkpoint_folders(spark)
    checkpoints_per_pass = []
    original_summed = blocks.RowBlocks.summed

    def summed_spy(*args):
        checkpoints_per_pass.append(
            list_checkpoint_folders(spark) - initial_checkpoints
        )
        return original_summed(*args)

    monkeypatch.setattr(blocks.RowBlocks, "summed", summed_spy)
    assert len(examples.fit("price", TreeParams(trees=15, max_depth=2)).trees) == 15
    assert (
        len(set().union(*checkpoints_per_pass)) > 2
        and max(map(len, checkpoints_per_pass)) == 2
    )
    assert list_checkpoint_folders(spark) <= initial_checkpoints


def test_materialised_training_data_has_bounded_disk_usage(spark):
    def list_files() -> set[Path]:
        return {
            path for path in Path(get_shared_folder(spark)).rglob("*") if path.is_file()
        }

    num_rows = 20_000
    features = [f"feature_{i}" for i in range(12)]
    initial_files = list_files()
    feature_exprs = (
        f"pmod(xxhash64(id, {i}), 5) as {name}" for i, name in enumerate(features)
    )
    quotes_df = deduplicate_quotes(
        spark.range(num_rows).selectExpr("id", *feature_exprs), "id", features
    )
    encoded = Examples.encode(
        quotes_df, FeatureEncoder.fit(quotes_df, features), TREES_ONLY_CONFIG, ["id"]
    )
    assert quotes_df.count() == encoded.rows.count() == num_rows
    assert (
        sum(path.stat().st_size for path in list_files() - initial_files)
        < 60 * num_rows
    )


@pytest.mark.parametrize("count", [0, 1, 700, 5000, 70_000])
def test_leaf_routing_matches_naive_traversal_for_any_batch_size(count):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 40, (count, 6), np.uint8)
    forest = generate_random_trees(rng, (0, 1, 4, 9), 6, 40)
    for root, (nodes, indices) in zip(forest.roots, forest.routes(bins), strict=True):
        expected = np.full(count, root)
        for _ in range(9):
            goes_right = (
                bins[np.arange(count), forest.feature[expected]]
                > forest.threshold[expected]
            )
            expected = forest.left[expected] + goes_right
        assert (nodes[indices] == expected).all() and (
            forest.values(nodes, indices) == forest.value[expected]
        ).all()


def test_feature_bundling_preserves_per_feature_histograms():
    rng = np.random.default_rng(4)
    bin_counts = np.array([3, 40, 1, 2, 3, 9, 33, 3, 255])
    bins = (rng.random((30_000, len(bin_counts))) * bin_counts).astype(np.uint8)
    features = [0, 1, 2, 3, 5, 6, 7, 8]
    rows = np.flatnonzero(rng.random(len(bins)) < 0.8)
    slots = rng.integers(1, 4, len(rows))
    grad_hess = rng.normal(size=len(rows)) + 1j * rng.random(len(rows))
    actual = np.zeros((2, 5, bin_counts.sum()))
    expected = np.zeros((5, bin_counts.sum()), complex)
    histograms.BundledBins(bins, bin_counts).fill(
        actual, rows, slots, features, grad_hess
    )
    for feature in features:
        np.add.at(
            expected,
            (slots, bin_counts[:feature].sum() + bins[rows, feature]),
            grad_hess,
        )
    assert actual[0] + 1j * actual[1] == pytest.approx(expected, abs=1e-9)
    assert len(histograms.bundles(bin_counts.tolist(), features, 2048)) == 3


def test_checkpointed_blocks_are_compressed_and_drop_unused_data(examples, monkeypatch):
    monkeypatch.setattr(boosting, "STORE_TREES", 0)
    monkeypatch.setattr(boosting, "STORE_SCORES", 0)
    bytes_per_row = []
    original_summed = blocks.RowBlocks.summed

    def summed_spy(row_blocks, *args):
        bytes_per_row.append(
            row_blocks.table.selectExpr("sum(length(block))").first()[0]
            / row_blocks.rows
        )
        return original_summed(row_blocks, *args)

    monkeypatch.setattr(blocks.RowBlocks, "summed", summed_spy)
    zero_tree_specs = [
        FitSpec(DataSplit(label), TreeParams(trees=0)) for label in ("price", "skewed")
    ]
    examples.fit_all(
        [*zero_tree_specs, FitSpec(PRESENCE_ROWS, TreeParams(trees=8, max_depth=1))]
    )
    assert bytes_per_row[0] < 26 and bytes_per_row[-1] < 17


def test_large_partial_sums_are_merged_before_collecting_to_driver(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", (100, 100))
    input_df = spark.range(1200)
    array_size = 2**17
    collected = []
    row_blocks = blocks.RowBlocks.of(
        input_df,
        "id",
        lambda batch: {"rows": [np.full(array_size, float(len(batch)))]},
        checkpoint,
    )
    original_to_arrow = type(input_df).toArrow
    monkeypatch.setattr(
        type(input_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    sums = row_blocks.summed(methodcaller("items"), 8 * array_size)
    assert row_blocks.tasks == 12 and (sums["rows"][0] == 1200).all()
    assert sum(table.nbytes for table in collected) < 2 * 8 * array_size


@pytest.mark.parametrize("features", [list(range(304)), [0, 2, 3, 290, 302]])
def test_one_hot_features_are_bundled_and_keep_separate_histograms(
    features, monkeypatch
):
    rng = np.random.default_rng(6)
    bin_counts = np.array([9, *[3] * 300, 2, 2, 3])
    created_bundles = []
    one_hot_bins = 1 + (rng.integers(0, 301, 5000)[:, None] == np.arange(300))
    other_bins = rng.integers(0, bin_counts[[0, 301, 302, 303]], (5000, 4))
    bins = np.hstack([other_bins[:, :1], one_hot_bins, other_bins[:, 1:]]).astype(
        np.uint8
    )
    rows = np.arange(0, 5000, 2)
    slots = rng.integers(1, 4, len(rows))
    grad_hess = rng.normal(size=len(rows)) + 1j * rng.random(len(rows))
    actual = np.zeros((2, 5, bin_counts.sum()))
    expected = np.zeros((5, bin_counts.sum()), complex)
    original_bundles = histograms.bundles
    monkeypatch.setattr(
        histograms,
        "bundles",
        lambda *args: created_bundles.extend(original_bundles(*args))
        or created_bundles,
    )
    histograms.BundledBins(bins, bin_counts).fill(
        actual, rows, slots, features, grad_hess
    )
    for feature in features:
        np.add.at(
            expected,
            (slots, bin_counts[:feature].sum() + bins[rows, feature]),
            grad_hess,
        )
    assert actual[0] + 1j * actual[1] == pytest.approx(expected, abs=1e-9)
    assert len(created_bundles) <= 4


@pytest.mark.parametrize(
    ("share", "leaves", "entered"),
    [(0.8, 1, 1), (0.8, 4, 1), (0.1, 4, 3), (0.8, 40, 3)],
)
def test_trees_with_overlapping_rows_are_batched_and_keep_separate_histograms(
    share, leaves, entered, monkeypatch
):
    rng = np.random.default_rng(5)
    num_rows = 30_000
    bin_counts = np.array([30, 7, 41, 2, 2, 2, 12])
    bins = rng.integers(bin_counts, size=(num_rows, len(bin_counts))).astype(np.uint8)
    bins[:, 3:6] = rng.integers(4, size=(num_rows, 1)) == np.arange(3)
    grad_hess = rng.normal(size=num_rows) + 1j * rng.random(num_rows)
    assignments = []
    expected = np.zeros((3 * leaves, bin_counts.sum()), complex)
    for tree_index, features in enumerate(
        ([0, 1, 2, 3, 4, 5, 6], [0, 1, 2, 4, 6], [0, 2, 3, 5, 6])
    ):
        rows = np.flatnonzero(rng.random(num_rows) < share)
        slots = tree_index * leaves + rng.integers(leaves, size=len(rows))
        assignments.append(histograms.LeafAssignments(rows, slots, features))
        for feature in features:
            np.add.at(
                expected,
                (slots, bin_counts[:feature].sum() + bins[rows, feature]),
                grad_hess[rows],
            )
    actual = np.zeros((2, *expected.shape))
    calls = []
    original_sums = histograms.BundledBins._sums
    monkeypatch.setattr(
        histograms.BundledBins,
        "_sums",
        lambda *args: calls.append(args) or original_sums(*args),
    )
    histograms.BundledBins(bins, bin_counts).fill_all(actual, assignments, grad_hess)
    assert (
        np.allclose(actual, [expected.real, expected.imag])
        and ((actual[1] > 0) == (expected.imag > 0)).all()
    )
    assert len(calls) == entered
