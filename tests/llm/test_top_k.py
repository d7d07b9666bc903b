import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from quotemarket.llm import top_k
from quotemarket.llm.top_k import (
    find_top_k_rows,
    select_exact_dtype,
    quantise,
    read_sorted_lists,
    top_k_search,
)
from tests.llm.support import table
from tests.support import collect_tuples

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize(
    ("count", "spread"), [(1, 3), (2, 1), (3, 2), (7, 0), (50, 1), (400, 30)]
)
def test_score_bounds_identify_top_k_rows(count, spread):
    rng = np.random.default_rng(count)
    vectors, queries = (
        rng.integers(-spread, spread + 1, (num_rows, 6)).astype(float)
        for num_rows in (count, 25)
    )
    k = min(count, 5)
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k]
    assert np.array_equal(
        np.sort(find_top_k_rows(queries, read_sorted_lists(vectors), count, k)),
        np.sort(expected),
    )


def test_scan_stops_early_when_no_other_row_can_reach_top_k():
    vectors = np.random.default_rng(1).integers(-3, 4, (1000, 4)).astype(float)
    vectors[[5, 700]] = 100
    scan_steps = read_sorted_lists(vectors)
    assert find_top_k_rows(np.ones((1, 4)), scan_steps, 1000, 2).tolist() == [[5, 700]]
    assert next(scan_steps).unread.mean() == 0.25


@pytest.mark.parametrize(
    ("size", "kind"), [(2**10, np.float32), (2**12, np.float64), (2**29, object)]
)
def test_large_scores_are_ranked_without_precision_loss(size, kind):
    rng = np.random.default_rng(size)
    vectors = np.column_stack([np.full((300, 3), size), rng.integers(-40, 40, 300)])
    queries = np.array([[size, size, size, 1], [size, size, size, -1]])
    assert select_exact_dtype(queries, vectors) is kind
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :9]
    actual = find_top_k_rows(
        queries.astype(kind), read_sorted_lists(vectors.astype(kind)), 300, 9
    )
    assert np.array_equal(np.sort(actual), np.sort(expected))


def test_sharded_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 100)
    monkeypatch.setattr(top_k, "SHARDS_PER_BATCH", 1)
    valid_vectors = dict(
        enumerate(np.random.default_rng(2).integers(-2, 3, (90, 4)).tolist(), -20)
    )
    valid_vectors |= {
        100: [],
        102: [3],
        104: [2**30, -(2**30), 1, 0],
        105: [2**30, -(2**30), 0, 1],
        106: [0, 0, 0, 0],
    }
    ignored_rows = [
        (110, None),
        (112, [1, None, 1, 1]),
        (None, [9, 9, 9, 9]),
        (114, [2**31, 0, 0, 0]),
        (0, [50, 0, 0, 0]),
    ]
    vectors_df = table(
        spark,
        [*valid_vectors.items(), (2, valid_vectors[2]), *ignored_rows],
        VECTORS_SCHEMA,
    )
    expected = []
    for query_id in (vec_id for vec_id in valid_vectors if vec_id % 2 == 0):
        neg_scores = (
            (
                -sum(
                    map(math.prod, zip(valid_vectors[query_id], valid_vectors[vec_id]))
                ),
                vec_id,
            )
            for vec_id in valid_vectors
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:7], 1)
        ]
    assert sorted(
        collect_tuples(top_k_search(vectors_df.where("vec_id % 2 = 0"), vectors_df, 7))
    ) == sorted(expected)


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    rows = [
        (1, [0.5, -0.01]),
        (2, [0.25, 1.0]),
        (3, [math.nan, 0.0]),
        (4, [-math.inf, 0.0]),
    ]
    vectors_df = table(spark, rows, "vec_id bigint, x array<float>").withColumn(
        "vector", quantise(col("x"), 64)
    )
    assert collect_tuples(top_k_search(vectors_df, vectors_df, 20)) == [
        (1, 1, 2, 448),
        (2, 1, 1, 448),
    ]
    assert (
        collect_tuples(top_k_search(vectors_df, table(spark, [], VECTORS_SCHEMA), 20))
        == []
    )
    assert (
        collect_tuples(top_k_search(table(spark, [], VECTORS_SCHEMA), vectors_df, 20))
        == []
    )
