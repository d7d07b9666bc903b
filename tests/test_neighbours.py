import numpy as np
import pytest

from quotemarket.operators.neighbours import find_nearest_neighbours
from quotemarket.plans.exploration.jobs import approx_similar_quotes, similar_profiles
from quotemarket.sources.tables import create_small_dataframe
from tests.support import query, collect_tuples

VECTORS_SCHEMA = "id bigint, a int, b int, c int"


def assert_nearest_neighbours(actual, vectors, slack=1.0):
    """Check (id, neighbour, similarity) rows against brute-force pairwise cosine similarities."""
    valid_vectors = {
        key: vector
        for key, vector in vectors.items()
        if None not in vector and any(vector)
    }
    unit_vectors = np.array(list(valid_vectors.values()), float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    index = {key: position for position, key in enumerate(valid_vectors)}
    np.fill_diagonal(similarities, -np.inf)
    assert sorted(row[0] for row in actual) == sorted(valid_vectors)
    for key, neighbour, similarity, *_ in actual:
        assert similarity == pytest.approx(
            similarities[index[key], index[neighbour]], abs=1e-12
        )
        assert 1 - similarity <= slack * (1 - similarities[index[key]].max()) + 1e-12


@pytest.mark.parametrize("slack", [1.0, 2.0])
def test_finds_nearest_neighbours_across_many_small_cells(spark, slack):
    rng = np.random.default_rng(5)
    scattered = rng.integers(-60, 60, (500, 3))
    clustered = rng.integers(0, 3, (300, 3)) + [500, 20, 0]
    vectors = dict(
        enumerate(
            [
                *scattered.tolist(),
                *clustered.tolist(),
                [0, 0, 0],
                [1, None, 2],
                [2, 4, 6],
                [1, 2, 3],
            ]
        )
    )
    df = create_small_dataframe(
        spark, [(key, *vector) for key, vector in vectors.items()], VECTORS_SCHEMA
    )
    assert_nearest_neighbours(
        find_nearest_neighbours(
            df, "id", ["a", "b", "c"], slack, cell_points=20
        ).collect(),
        vectors,
        slack,
    )


def test_single_row_has_no_neighbour(spark):
    assert collect_tuples(
        find_nearest_neighbours(
            create_small_dataframe(spark, [(1, 1, 2, 3)], VECTORS_SCHEMA),
            "id",
            ["a", "b", "c"],
        )
    ) == [(1, None, None)]


def test_similar_profiles_returns_nearest_neighbour_and_price_gap(spark, data_dir):
    profiles = query(
        data_dir,
        """select id_case, [contractor_age, licence_age, vehicle_age, vehicle_power] as vector,
               if(isnan(arvix_price), null, arvix_price) as price
           from crawl_quotes where base_profile is null""",
    )
    actual = similar_profiles(spark, data_dir).collect()
    prices = {row["id_case"]: row["price"] for row in profiles}
    assert_nearest_neighbours(
        actual, {row["id_case"]: row["vector"] for row in profiles}
    )
    for row in actual:
        price = prices[row.id_case]
        neighbour_price = prices[row.neighbour_id]
        assert row.price_gap == (
            None if None in (price, neighbour_price) else neighbour_price - price
        )


def test_approx_similar_quotes_ignores_duplicate_deliveries(spark, rough_dir):
    quotes = query(
        rough_dir,
        """select unique_id, [2025 - contractor_birth_year, 2025 - driver_licence_year, 2025 - vehicle_make_year,
                              vehicle_power, number_of_damages] as vector
           from aggregator_quotes""",
    )
    vectors = {row["unique_id"]: row["vector"] for row in quotes}
    assert_nearest_neighbours(
        approx_similar_quotes(spark, rough_dir).collect(), vectors, slack=2.0
    )
