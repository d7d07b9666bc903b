from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from quotemarket.operators import bounded, ordering, quantiles
from quotemarket.sources.tables import create_small_dataframe
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def lopsided():
    """Return (id, group, value) rows with skewed group sizes, a null group key and many tied values."""
    rng = np.random.default_rng(3)
    groups = (
        ["hot"] * 2000
        + [None] * 300
        + ["one"]
        + ["two"] * 2
        + [f"g{n % 9}" for n in range(200)]
    )
    values = np.where(
        rng.random(len(groups)) < 0.4, 5.0, rng.normal(0, 50, len(groups)).round(1)
    )
    return [
        (row_id, group, float(value))
        for row_id, (group, value) in enumerate(zip(groups, values, strict=True))
    ]


def test_row_ids_are_consecutive_and_ordered_across_partitions(spark, as_if_large):
    keys = np.random.default_rng(0).choice(10**12, 3000, replace=False).tolist()
    numbered_df = ordering.with_row_ids(
        create_small_dataframe(spark, [(key,) for key in keys], "key bigint"), ["key"]
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        (key, row_id) for row_id, key in enumerate(sorted(keys))
    ]


def test_key_ranks_are_dense_for_clustered_sparse_extreme_and_null_keys(
    spark, as_if_large
):
    keys = [
        None,
        -(2**63),
        *range(-5000, 9000, 3),
        *range(10**6, 10**9, 10**6),
        2**63 - 1,
    ]
    ranked_df = ordering.with_key_ranks(
        create_small_dataframe(spark, [(key,) for key in reversed(keys)], "key bigint"),
        "key",
    )
    assert dict(collect_tuples(ranked_df)) == {
        key: rank for rank, key in enumerate(keys)
    }
    string_keys_df = create_small_dataframe(spark, [("b",), ("a",)], "key string")
    assert dict(collect_tuples(ordering.with_key_ranks(string_keys_df, "key"))) == {
        "a": 0,
        "b": 1,
    }
    assert (
        collect_tuples(
            ordering.with_key_ranks(create_small_dataframe(spark, [], "key int"), "key")
        )
        == []
    )


def test_running_totals_accumulate_across_partitions_for_skewed_group(
    spark, as_if_large, lopsided
):
    df = create_small_dataframe(
        spark, lopsided, "id int, g string, x double"
    ).withColumn("w", col("id") % 7)
    totals_df = ordering.with_running_totals(df, ["g"], [desc("id")], ["w"])
    assert (
        totals_df.where("g = 'hot'").select(spark_partition_id()).distinct().count() > 1
    )
    actual = totals_df.toPandas().sort_values("id", ascending=False)
    groups = actual.groupby("g", dropna=False)["w"]
    assert actual["w_running"].tolist() == groups.cumsum().tolist()
    assert actual["w_total"].tolist() == groups.transform("sum").tolist()


def test_exact_quantiles_match_numpy_at_every_percentile(spark, as_if_large, lopsided):
    df = create_small_dataframe(
        spark, [*lopsided, (-1, "empty", None)], "id int, g string, x double"
    )
    actual = {
        (row.g, row.level): row.quantile
        for row in quantiles.exact_quantiles(df, "x", ["g"]).collect()
    }
    expected = {
        (group, level): np.percentile([x for _, g, x in lopsided if g == group], level)
        for group in {g for _, g, _ in lopsided}
        for level in range(101)
    }
    assert actual == pytest.approx(expected)


def test_quantile_bins_never_split_ties(spark, lopsided):
    binned_pdf = quantiles.quantile_bins(
        create_small_dataframe(spark, lopsided, "id int, g string, x double"), "x", 10
    ).toPandas()
    assert (
        binned_pdf["bin"].tolist()
        == pd.qcut(binned_pdf["x"], 10, labels=False, duplicates="drop").tolist()
    )


@pytest.mark.parametrize(
    ("values", "bins"), [([], []), ([4.0, 4.0], [0, 0]), ([None, 1.0], [None, 0])]
)
def test_quantile_bins_handle_degenerate_columns(spark, values, bins):
    binned_df = quantiles.quantile_bins(
        create_small_dataframe(spark, [(value,) for value in values], "x double"),
        "x",
        4,
    )
    assert [row.bin for row in binned_df.collect()] == bins


def test_dedupe_keeps_whole_rows_including_nulls(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 5, "y"), (None, 6, None)]
    df = create_small_dataframe(spark, rows, "k string, n int, v string")
    assert collect_tuples(ordering.dedupe(df, ["k"], "n")) == [
        ("a", 1, None),
        (None, 5, "y"),
    ]
    assert collect_tuples(ordering.dedupe(df, ["k"], "n", keep="last")) == [
        ("a", 2, "x"),
        (None, 6, None),
    ]


def test_duplicates_are_numbered_or_dropped(spark, capsys):
    df = create_small_dataframe(
        spark, [(1, None)] * 25 + [(2, "b")] * 10 + [(3, "c")], "k int, v string"
    )
    numbered_rows = ordering.number_duplicates(df, per_task=10).collect()
    assert Counter((row.k, row.copy_no) for row in numbered_rows) == Counter(
        (key, copy_no)
        for key, count in {1: 25, 2: 10, 3: 1}.items()
        for copy_no in range(count)
    )
    deduplicated_df = ordering.drop_copies(df, "k")
    deduplicated_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert collect_tuples(deduplicated_df) == [(1, None), (2, "b"), (3, "c")]


@pytest.mark.parametrize(
    "broadcast_bytes, shuffled", [(bounded.BROADCAST_BYTES, 7), (-1, 104)]
)
def test_deduplication_shuffles_only_duplicate_keys_when_broadcastable(
    spark, monkeypatch, broadcast_bytes, shuffled
):
    shuffled_counts = []
    original_drop_copies = ordering.drop_copies
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        ordering,
        "drop_copies",
        lambda df, key: shuffled_counts.append(df.count())
        or original_drop_copies(df, key),
    )
    unique_rows = [(None, "none"), *((key, f"row {key}") for key in range(99))]
    input_df = create_small_dataframe(
        spark,
        [*unique_rows, unique_rows[0], unique_rows[5], unique_rows[5], unique_rows[9]],
        "id int, count string",
    )
    actual = ordering.deduplicate_to_parquet(input_df, "id").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(unique_rows, key=str)
    assert shuffled_counts == [shuffled]
