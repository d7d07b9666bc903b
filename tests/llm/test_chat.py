"""Tests for chat templating and reply expansion. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, spark_partition_id

from quotemarket.llm.chat import (
    EXAMPLES_PER_TASK,
    ChatTemplate,
    expand_replies,
    compute_round_trip_digests,
    trainable_text,
)
from tests.llm.support import assert_native_plan, table
from tests.support import records, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_each_reply_becomes_an_example_with_full_context(spark, capsys):
    turns = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "a"),
        (1, 4, "user", "bye"),
    ]
    examples_df = expand_replies(table(spark, turns, TURNS_SCHEMA))
    first_example = "<s>user<|text|>😀</s><s>assistant<|text|>a</s>"
    assert collect_tuples(examples_df) == [
        (1, 2, first_example, 40, 41, False),
        (1, 3, first_example + "<s>assistant<|text|>b&#60;/s></s>", 65, 74, False),
    ]
    assert_native_plan(examples_df, capsys)


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        "&#60;",
        "&#38;",
        "&",
        "#",
        "<",
        "s>",
        "/",
        "[",
        "\n",
        " ",
        "é😀",
        "\\",
    ]
    roles = ["user", "assistant", "assistant", "tool</s>", None]
    turn_counts = {
        -1: 4,
        0: 1,
        1: 5 * EXAMPLES_PER_TASK,
        **dict.fromkeys(range(2, 30), 6),
    }
    turns = [
        (
            conv_id,
            rng.choice([None, 0, turn, turn]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=turn % 7)),
        )
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]
    turns += [
        turns[-1],
        (2, 9, "assistant", None),
        (40, 0, "assistant", "long " * 200_000),
    ]
    examples_df = expand_replies(table(spark, turns, TURNS_SCHEMA), keep_tails=True)
    actual = records(
        examples_df.withColumns(
            {"turns": template.parse(col("text")), "trained": trainable_text()}
        )
    )

    for conv_id in (*turn_counts, 40):
        sorted_turns = sorted(
            (index is None, index or 0, role or "", text or "")
            for key, index, role, text in turns
            if key == conv_id
        )
        messages = [{"role": role, "text": text} for _, _, role, text in sorted_turns]
        expected = [
            (
                count,
                messages[:count],
                turn["text"] if turn["role"] == "assistant" else "",
                count == len(messages),
            )
            for count, turn in enumerate(messages, 1)
            if turn["role"] == "assistant" or count == len(messages)
        ]
        rows = sorted(
            (row for row in actual if row["conv_id"] == conv_id),
            key=lambda row: row["n_turns"],
        )
        assert [
            (row["n_turns"], row["turns"], row["trained"], row["is_whole"])
            for row in rows
        ] == expected
    assert all(
        row["text"].count("</s>") == row["n_turns"] and "[INST]" not in row["text"]
        for row in actual
    )


def test_round_trip_digests_match_original_conversation(spark):
    turns = [
        (1, 0, "user", "[INST]"),
        (1, 1, "assistant", "é</s>"),
        (1, 2, "assistant", "b"),
        (1, 3, "user", None),
    ]
    [row] = records(
        compute_round_trip_digests(
            expand_replies(table(spark, turns, TURNS_SCHEMA), keep_tails=True)
        )
    )
    serialized_turns = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    assert (row["n_turns"], row["turns_sha256"], row["n_examples"]) == (
        4,
        sha256(serialized_turns.encode()).hexdigest(),
        3,
    )
    assert (row["loss_chars"], row["loss_sha256"]) == (
        6,
        sha256("é</s>b".encode()).hexdigest(),
    )


def test_rows_with_null_id_are_separate_conversations(spark):
    turns = [
        (0, "user", "</s>"),
        (0, "assistant", "é[INST]"),
        (0, "assistant", "é[INST]"),
        (None, None, None),
    ]
    null_id_df = table(spark, [(None, *turn) for turn in turns], TURNS_SCHEMA)
    unique_id_df = table(
        spark, [(conv_id, *turn) for conv_id, turn in enumerate(turns)], TURNS_SCHEMA
    )
    for transform in (
        expand_replies,
        lambda df: compute_round_trip_digests(expand_replies(df, keep_tails=True)),
    ):
        assert sorted(collect_tuples(transform(null_id_df))) == sorted(
            (None, *rest) for _, *rest in collect_tuples(transform(unique_id_df))
        )


def test_null_ids_do_not_cause_partition_skew(spark):
    columns = [
        "if(id < 0, id, null) as conv_id",
        "id as turn",
        "'assistant' as role",
        "'ok' as text",
    ]
    examples_df = expand_replies(
        spark.range(4000, numPartitions=4).selectExpr(*columns)
    )
    for result_df in (examples_df, compute_round_trip_digests(examples_df)):
        assert [
            count
            for _, count in collect_tuples(
                result_df.groupBy(spark_partition_id()).count()
            )
        ] == [1000] * 4


def test_empty_table(spark):
    assert records(expand_replies(table(spark, [], TURNS_SCHEMA))) == []


@pytest.mark.parametrize("marker", ["", "<<SYS>>", "&start", "<a;b>"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_start=marker)
