import random
from collections import Counter
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from quotemarket.llm import mixing
from quotemarket.llm.mixing import (
    Mixture,
    cycling_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from quotemarket.sources.tables import create_small_dataframe
from tests.llm.support import assert_extra_columns_preserved, assert_native_plan, table
from tests.support import records, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    ("mixture", "targets"),
    [
        # Of 2,070 words, "B" is capped at 100, which pushes "é" over its cap of 600; the rest is split 1:3.
        (
            Mixture(cycling_weights([3, 1, 2]), budget=1.8),
            {"B": 100, "a": 342.5, "é": 600, None: 1027.5},
        ),
        (
            Mixture(fixed_weights({"B": 1, None: 1}), budget=3),
            {"B": 100, "a": 0, "é": 0, None: 1200},
        ),
    ],
)
def test_redistributes_shortfall_from_capped_sources(spark, mixture, targets):
    sources = create_small_dataframe(
        spark,
        [("a", 200), (None, 600), ("é", 300), ("B", 50)],
        "source string, source_size bigint",
    )
    assert {
        source: target
        for source, _, target in collect_tuples(
            compute_source_targets(sources, mixture)
        )
    } == pytest.approx(targets)


def test_each_source_is_within_one_document_of_its_target(spark, capsys):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (index, "word " * int(rng.paretovariate(1.5) * 3), rng.choice(sources))
        for index in range(900)
    ]
    rows += [rows[0]] * 40 + [
        (None, "no\tid", "a"),
        (901, None, "a"),
        (902, " \n", "void"),
        (903, "x " * 100_000, "z"),
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    mixture = Mixture(cycling_weights([3, 1, 2]), budget=0.1)
    plan_df = plan_mix(docs, mixture)
    plan_rows = records(plan_df)
    assert len(plan_rows) == len(rows)
    for source in {*sources, "void", "z"}:
        source_rows = [row for row in plan_rows if row["source"] == source]
        sizes = [len((row["text"] or "").split()) for row in source_rows]
        assert [row["size"] for row in source_rows] == sizes
        assert {row["source_size"] for row in source_rows} == {sum(sizes)}
        assert abs(
            sum(row["size"] * row["copies"] for row in source_rows)
            - source_rows[0]["target"]
        ) <= max(sizes)
        assert all(
            abs(row["copies"] - (row["size"] and row["target"] / sum(sizes))) < 1
            for row in source_rows
        )
    assert {row["copies"] for row in plan_rows} == {0, 1, 2}
    assert_native_plan(plan_df, capsys)

    mixed_rows = records(mix_sources(docs.repartition(5), mixture))
    assert Counter((row["doc_id"], row["copy_no"]) for row in mixed_rows) == Counter(
        (row["doc_id"], copy_index + 1)
        for row in plan_rows
        for copy_index in range(row["copies"])
    )
    assert_extra_columns_preserved(plan_rows + mixed_rows)


def test_copy_counts_match_cumulative_sum_per_source(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (index, "word " * rng.randrange(6), rng.choice(["a", "a", "b", None]))
        for index in range(700)
    ]
    plan_df = plan_mix(
        table(spark, rows, DOCS_SCHEMA),
        Mixture(cycling_weights([3, 1, 2]), budget=0.9, seed=7),
    )
    hash_columns = {
        "draw": expr("xxhash64(7, doc_id, text)"),
        "offset": expr("pmod(xxhash64(7, source), 1000000000)"),
    }
    running_totals = {}
    for row in sorted(
        records(plan_df.withColumns(hash_columns)),
        key=lambda row: (row["size"], row["draw"]),
    ):
        prev_total = running_totals.get(row["source"], Fraction(row["offset"], 10**9))
        running_totals[row["source"]] = prev_total + (
            Fraction(row["target"]) / row["source_size"] if row["size"] else 0
        )
        assert row["copies"] == floor(running_totals[row["source"]]) - floor(prev_total)
    assert len(running_totals) == 3


def test_splitting_large_group_into_more_cells_preserves_mix(spark, monkeypatch):
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "if(id % 9 = 0, 'a b c', 'a b') as text", "'hot' as source"
    )
    mixture = Mixture(cycling_weights([1]), budget=0.37)
    expected = sorted(
        collect_tuples(plan_mix(docs, mixture).select("doc_id", "copies"))
    )
    monkeypatch.setattr(mixing, "CELL_DOCUMENTS", 8)
    _, cells = mixing.count_cells(docs, xxhash64("doc_id"))
    assert cells.agg(F.max("count")).first()[0] < 20
    assert (
        sorted(collect_tuples(plan_mix(docs, mixture).select("doc_id", "copies")))
        == expected
    )


def test_splitting_cell_skewed_by_duplicate_rows_preserves_mix(spark, monkeypatch):
    rows = [(index, "word " * (index % 3 + 1), None) for index in range(600)] + [
        (None, "word word", None)
    ] * 300
    docs = table(spark, rows, DOCS_SCHEMA)
    mixture = Mixture(cycling_weights([1]), budget=1.37)
    expected = Counter(
        collect_tuples(plan_mix(docs, mixture).select("doc_id", "copies"))
    )
    monkeypatch.setattr(mixing, "CELL_DOCUMENTS", 16)
    cell, cells = mixing.count_cells(docs, xxhash64("doc_id"))
    docs_with_cells = docs.withColumns({"cell": cell, "draw": xxhash64("doc_id")})
    counts = [
        row["count"]
        for row in records(
            mixing.split_skewed_cells(docs_with_cells, cells, "cell", "draw")[1]
        )
    ]
    assert max(counts) <= 16 and sum(counts) == len(rows)
    plan_rows = records(plan_mix(docs, mixture))
    assert Counter((row["doc_id"], row["copies"]) for row in plan_rows) == expected
    assert_extra_columns_preserved(plan_rows)


def test_empty_table(spark):
    assert (
        records(
            mix_sources(table(spark, [], DOCS_SCHEMA), Mixture(cycling_weights([1])))
        )
        == []
    )
