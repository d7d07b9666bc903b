import numpy as np
import pytest
from pyspark.sql.functions import col

from quotemarket.operators import bounded, joins
from quotemarket.sources.tables import create_small_dataframe
from tests.support import collect_tuples

INTERVALS = [
    (None, None),
    (None, -3.0),
    (0.0, 0.0),
    (-0.5, 0.5),
    (18.0, 25.0),
    (25.0, 40.0),
    (9.0, 2.0),
    (1e15, None),
]
VALUES = [
    None,
    0.0,
    -3.0,
    18.0,
    25.0,
    40.0,
    1e14,
    1e300,
    float("-inf"),
    *np.linspace(-5, 45, 101).tolist(),
]


def holding(value):
    return [
        interval_id
        for interval_id, (lo, hi) in enumerate(INTERVALS)
        if value is not None
        and (lo is None or lo <= value)
        and (hi is None or value <= hi)
    ]


@pytest.fixture
def sides(spark):
    intervals = [(interval_id, *bounds) for interval_id, bounds in enumerate(INTERVALS)]
    return (
        create_small_dataframe(spark, list(enumerate(VALUES)), "id int, x double"),
        create_small_dataframe(spark, intervals, "line int, lo double, hi double"),
    )


def test_range_join_matches_brute_force(sides, as_if_large):
    actual = joins.range_join(*sides, "x").select("id", "line").collect()
    assert sorted(map(tuple, actual)) == [
        (row_id, interval_id)
        for row_id, value in enumerate(VALUES)
        for interval_id in holding(value)
    ]


def test_range_matches_returns_one_row_per_input_row(sides):
    actual = sorted(
        joins.range_matches(*sides, "x", "line", "lines")
        .select("id", "lines.line")
        .collect()
    )
    assert [interval_ids or [] for _, interval_ids in actual] == list(
        map(holding, VALUES)
    )


def test_enrich_uses_first_lookup_row_for_duplicate_key(spark):
    quotes_df = create_small_dataframe(
        spark, [("a",), ("a",), ("z",), (None,)], "code string"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(2, "a", "late"), (1, "a", "first"), (3, None, "none")],
        "n int, k string, v string",
    )
    assert (
        collect_tuples(
            joins.enrich(quotes_df, lookup_df, "code", "k", ["v"], "n", "inner")
        )
        == [("a", "first")] * 2
    )
    assert collect_tuples(joins.enrich(quotes_df, lookup_df, "code", "k", ["v"], "n"))[
        2:
    ] == [("z", None), (None, None)]


def test_join_key_comparisons(spark):
    left = create_small_dataframe(spark, [(1,), (1,), (2,), (None,)], "k int")
    right = create_small_dataframe(
        spark, [(2, "x"), (2, "y"), (3, "z"), (None, "n")], "k int, v string"
    )
    assert collect_tuples(joins.semi_filter(left, right, ["k"])) == [(2,)]
    assert collect_tuples(joins.missing_keys(left, right, ["k"])) == [
        (1, 2, 0),
        (3, 0, 1),
    ]
    assert collect_tuples(joins.value_overlap(left, right, ["k"])) == [(2, 1, 2)]
    assert joins.natural_left_join(left, right).count() == 5
    with pytest.raises(ValueError, match="no column in common"):
        joins.natural_left_join(left, right.drop("k"))


def test_keeps_only_groups_with_all_required_values(spark):
    rows = [("a", 50), ("a", 55), ("a", 90), ("b", 50), ("b", 50), ("b", 60)]
    trims_df = create_small_dataframe(spark, rows, "model string, kw int")
    complete_df = joins.filter_complete_groups(
        trims_df,
        ["model"],
        "kw",
        create_small_dataframe(spark, [(50,), (55,), (55,)], "kw int"),
    )
    assert collect_tuples(complete_df) == [("a", 50), ("a", 55), ("a", 90)]


@pytest.mark.parametrize(
    ("rows", "keys", "broadcast"),
    [(10, 10, True), (10**5, 10, True), (10**5, 10**5, False)],
)
def test_broadcasts_only_when_estimated_or_measured_size_is_small(
    spark, capsys, monkeypatch, rows, keys, broadcast
):
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 1000)
    lookup_df = spark.range(rows).select((col("id") % keys).alias("id")).distinct()
    spark.range(10**10).join(bounded.broadcast_if_small(lookup_df), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


def test_enrich_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, as_if_large, capsys
):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    quotes_df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as code"
    )
    lookup_df = session.range(30_000).selectExpr("id as k", "id as line", "id + 1 as v")
    enriched_df = joins.enrich(quotes_df, lookup_df, "code", "k", ["v"], "line")
    assert [row.v - row.code for row in enriched_df.collect()] == [1] * 30_000
    enriched_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_collect_settings_raises_when_limit_is_exceeded(spark):
    assert len(bounded.collect_settings(spark.range(5), "things", limit=5)) == 5
    with pytest.raises(ValueError, match="More than 4 things"):
        bounded.collect_settings(spark.range(5), "things", limit=4)
