import random
import re

import pytest

from quotemarket.llm import decontamination
from quotemarket.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import assert_extra_columns_preserved, assert_native_plan, table
from tests.support import records

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple:
    def tokenize(raw_text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (raw_text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(width, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("limit", [decontamination.SLICE_HASHES, 15])
def test_hits_match_brute_force_with_full_or_sliced_broadcast(
    spark, monkeypatch, capsys, limit
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(decontamination, "SLICE_HASHES", limit)
    rng = random.Random(1)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbÉé7") + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    items = [
        *((index, generate_text(rng.randrange(3, 9))) for index in range(12)),
        (3, generate_text(6)),
        (None, generate_text(5)),
    ]
    items += [items[0], (20, items[1][1]), (21, None), (22, "?!")]
    rows = [(index, generate_text(rng.randrange(60))) for index in range(60)]
    rows += [rows[0], (1, items[2][1]), (None, items[4][1]), (70, None), (71, "")]
    marked_df = mark_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), width=4
    )
    actual = records(marked_df)
    assert len(actual) == len(rows)
    for row in actual:
        hit_positions = [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ]
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
        ) == brute_force_contamination(row["text"], items, 4)
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
    assert {row["contaminated"] for row in actual} == {True, False}
    assert_extra_columns_preserved(actual)
    assert_native_plan(marked_df, capsys)


def test_only_hits_are_shuffled_even_if_the_benchmark_is_large(
    spark, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    docs_df = spark.range(3).selectExpr("id as doc_id", "concat('a b ', id) as text")
    mark_contamination(docs_df, table(spark, [(1, "b 2")], ITEMS_SCHEMA)).explain()
    plan_nodes = re.findall(
        "Exchange hashpartitioning|BroadcastHashJoin|Generate", capsys.readouterr().out
    )
    assert plan_nodes[plan_nodes.index("Generate") - 1] == "BroadcastHashJoin"


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = table(spark, [(1, "What is six times seven?")], ITEMS_SCHEMA)
    long_text = "filler " * 200_000
    rows = [
        (1, "- Quiz: WHAT is six times seven? Easy; what is six, times seven"),
        (2, "What is six?"),
        (3, None),
    ]
    docs_df = table(spark, [*rows, (None, long_text + "what is six times seven. End")])
    cleaned_rows = records(cut_contamination(docs_df, benchmark_df))
    expected = {
        1: "- Quiz: Easy; ",
        2: "What is six?",
        3: None,
        None: long_text + "End",
    }
    assert {row["doc_id"]: row["text"] for row in cleaned_rows} == expected
    uncontaminated_rows = records(drop_contaminated(docs_df, benchmark_df))
    assert sorted(row["doc_id"] for row in uncontaminated_rows) == [2, 3]
    assert_extra_columns_preserved(cleaned_rows + uncontaminated_rows)


def test_empty_tables(spark):
    assert (
        records(
            mark_contamination(table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA))
        )
        == []
    )
    [row] = records(
        mark_contamination(table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA))
    )
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)
