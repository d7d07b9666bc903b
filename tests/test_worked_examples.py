"""Tests for metrics, spreads, tariffs, geography and prediction handling on small inputs with hand-computed results."""

from math import log, sqrt

import numpy as np
import pytest
from pytest import approx
from quotemarket.operators import geography, predictions, spreads
from quotemarket.operators import regression_metrics as regression
from quotemarket.operators.quantiles import selected_quantiles
from quotemarket.sources.files import read_tables
from quotemarket.sources.tables import create_small_dataframe
from tests.support import collect_tuples

PAIRS_SCHEMA = "run int, id int, actual double, prediction double"
LOOKUPS_SCHEMA = "line_no bigint, insurer string, title string, lookup_key string, lookup_value string, lo int, hi int"


@pytest.fixture(scope="module")
def pairs(spark):
    """Return actual/prediction pairs with errors 10, -10, -4 and 0. The third pair's relative error is undefined."""
    rows = [
        (1, 1, 100.0, 90.0),
        (1, 2, 200.0, 210.0),
        (1, 3, 0.0, 4.0),
        (1, 4, 100.0, 100.0),
    ]
    return create_small_dataframe(spark, rows, PAIRS_SCHEMA)


def test_error_metrics_skip_zero_prices_only_to_avoid_division_by_zero(pairs):
    row = regression.error_metrics(pairs, ["run"]).first()
    assert (row.n, row.mae, row.mae_percent, row.mse) == (4, 6, 6, 54)
    assert (row.mae_std, row.mape, row.mape_std) == approx((sqrt(24), 0.05, 0.05))


def test_error_quantiles_interpolate_and_largest_errors_break_ties_by_key(pairs):
    assert sorted(
        collect_tuples(regression.error_quantiles(pairs, ["run"], [0, 50, 100]))
    ) == [
        (1, 0, -10, 0, -5, 0),
        (1, 50, -2, 7, 0, 5),
        (1, 100, 10, 10, 10, 10),
    ]
    assert collect_tuples(
        regression.largest_errors(pairs, ["run"], "id", k=2).select("place", "id")
    ) == [(1, 1), (2, 2)]


def test_selected_quantiles_are_exact_for_dense_bins(spark):
    rng = np.random.default_rng(1)
    groups = {
        "dense": rng.normal(1000, 1, 3000),
        "wide": rng.standard_cauchy(999).round(2),
        None: [5.0],
    }
    df = create_small_dataframe(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "g string, value double",
    )
    rows = selected_quantiles(df, ["g"], regression.ERROR_LEVELS).collect()
    assert len(rows) == 3 * len(regression.ERROR_LEVELS)
    assert all(
        row.quantile == approx(np.percentile(groups[row.g], row.level), rel=1e-11)
        for row in rows
    )


def test_calibration_assigns_boundary_values_to_lower_bin(spark):
    df = create_small_dataframe(
        spark, [(1, i, 100.0, 100.0 + i) for i in range(1, 6)], PAIRS_SCHEMA
    )
    bins_df = regression.calibration_numeric(df, ["run"], ["id"], bins=2).select(
        "bin", "n", "max_value", "mean_error"
    )
    assert collect_tuples(bins_df) == [(0, 3, 3, 2), (1, 2, 5, 4.5)]


def test_spreads_break_ties_by_lowest_id_and_flag_incomparable_groups(spark):
    rows = [
        ("a", 4, 10.0, 100.0),
        ("a", 2, 10.0, 100.0),
        ("a", 7, 20.0, 250.0),
        ("a", 5, 20.0, 250.0),
        ("free", 1, 10.0, 0.0),
        ("free", 3, 20.0, 8.0),
        ("alone", 6, 10.0, 9.0),
        ("alone", 8, 30.0, None),
    ]
    cars_df = create_small_dataframe(
        spark, rows, "g string, id bigint, worth double, price double"
    )
    assert collect_tuples(spreads.group_spread(cars_df, ["g"], "price", "id")) == [
        ("a", 4, 100, 175, 250, 150, 2, 5),
        ("alone", 1, 9, 9, 9, 0, 6, 6),
        ("free", 2, 0, 4, 8, 8, 1, 3),
    ]
    assert collect_tuples(
        spreads.proportionality_check(cars_df, ["g"], "worth", "price", "id")
    ) == [
        ("a", 4, 2, 5, 10, 0.5),
        ("alone", 1, 6, 6, 0, 10),
        ("free", 2, 1, 3, 10, 100),
    ]


def test_postal_dimension_uses_first_parseable_values_and_density_is_null_for_zero_area(
    spark,
):
    rows = [
        (1, "1000", 1, 1, "n/a", "4 km²"),
        (2, "1000", 2, 2, "12,345", "4.5 km²"),
        (3, "10000", 0, 0, "1", "1"),
    ]
    schema = "line_no int, postal_code string, latitude int, longitude int, population_text string, area_text string"
    assert collect_tuples(
        geography.postal_dimension(create_small_dataframe(spark, rows, schema))
    ) == [(1000, 1, 1, 12345, 4.5)]
    areas_df = create_small_dataframe(
        spark,
        [(1, 16.0), (3, 16.0), (5, 0.0)],
        "postal_code_population int, postal_code_area double",
    )
    assert [row.density for row in areas_df.select(geography.density()).collect()] == [
        0.062,
        0.188,
        None,
    ]


def test_gate_predictions_uses_latest_run_and_drops_only_quotes_with_unmasked_negative_prices(
    spark,
):
    rows = [
        (1, 1, "price", "a", 50.0),
        (1, 2, "price", "a", 70.0),
        (1, 3, "price", "b", -5.0),
        (1, 4, "presence", "b", 0.5),
        (2, 2, "price", "a", 60.0),
        (2, 3, "price", "b", -5.0),
        (2, 4, "presence", "b", 0.51),
    ]
    schema = "id_case int, run_id int, model_kind string, target_variable string, prediction double"
    predictions_df = create_small_dataframe(spark, rows, schema)
    assert collect_tuples(predictions.gate_predictions(predictions_df)) == [
        (1, "a", None, 70, 70),
        (1, "b", 0.5, None, 70),
    ]


def test_error_equal_to_quantile_threshold_is_not_labelled_large(spark):
    df = create_small_dataframe(
        spark, [(1, i, 100.0, 100.0 + i) for i in range(1, 6)], PAIRS_SCHEMA
    )
    assert collect_tuples(
        predictions.with_error_labels(df).where("label").select("id")
    ) == [(5,)]


def test_csv_reader_detects_multiline_values_and_keeps_first_duplicate_column(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('ID,id,note,id\n0,1,"two\nlines",9\n')
    (tmp_path / "b.csv").write_text('note;id\n"one ""line""";2\n')
    result_df = read_tables(
        spark, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"], "id int, note string"
    )
    assert collect_tuples(result_df) == [(1, "two\nlines"), (2, 'one "line"')]
