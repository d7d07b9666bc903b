"""Convert conversations into training examples, one per assistant turn, using only built-in DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lead,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

# Output size is quadratic in conversation length, so examples are distributed to tasks in batches of at most this size.
EXAMPLES_PER_TASK = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    These markers and the tokenizer's other ``reserved`` strings are control tokens. Inside a role or text, a control
    token's first character is escaped as a numeric character reference, so ``</s>`` becomes ``&#60;/s>``.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        remaining_chars = {char for token in self.controls for char in token[1:]}
        if first_chars & (
            remaining_chars | {"", *"&#;0123456789"}
        ) or remaining_chars & set("&;"):
            raise ValueError(
                "Control strings must not be able to overlap each other or a character reference"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        for token in ("&#", *self.controls):
            text = replace(text, lit(token), lit(f"&#{ord(token[0])};{token[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        for char in (*sorted({token[0] for token in self.controls}), "&"):
            text = replace(text, lit(f"&#{ord(char)};"), lit(char))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with unescaped ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.role_end, 1), lit(len(self.turn_start) + 1)
            )
            text = substring_index(turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turn_end_pattern = "".join(f"\\x{{{ord(char):x}}}" for char in self.turn_end)
        return transform(
            array_remove(split(formatted, turn_end_pattern), ""), parse_turn
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    assistant: str = "assistant",
    keep_tails: bool = False,
) -> DataFrame:
    """Build one training example per assistant turn, containing all turns up to and including it.

    Input columns: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are dropped.

    Output columns: ``conv_id``; ``n_turns`` in the example; the formatted ``text``; the loss mask from ``loss_start``
    to ``loss_end`` (exclusive, in code points), which covers only the final reply and is followed only by the end
    marker; and ``is_whole``, true if the example contains the full conversation. With ``keep_tails``, a conversation
    that doesn't end with an assistant turn gets an extra example with all its turns and an empty mask.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Each row with a null ``conv_id`` is its own conversation. A conversation
    must fit in a single row, since its last example contains all of it. Empty input produces no examples.
    """
    conversations = _format_conversations(turns, template, assistant, keep_tails)
    batch_starts = sequence(
        lit(1), greatest(size("examples"), lit(1)), lit(EXAMPLES_PER_TASK)
    )
    batches = conversations.withColumn("first", explode(batch_starts))
    batches = batches.withColumn(
        "examples", F.slice("examples", col("first"), EXAMPLES_PER_TASK)
    )
    num_partitions = turns.sparkSession.sparkContext.defaultParallelism
    overflow_batches = batches.where("first > 1").repartition(
        num_partitions, "conv_id", "first"
    )
    examples = (
        batches.where("first = 1")
        .union(overflow_batches)
        .select("conv_id", "whole", inline("examples"))
    )
    return examples.selectExpr(
        "conv_id",
        "n_turns",
        "left(whole, end) as text",
        "loss_start",
        "loss_end",
        "is_whole",
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        expr("substr(text, loss_start + 1, loss_end - loss_start)")
    )


def compute_round_trip_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the turns parsed from the full example and of all trainable text."""
    parsed = examples.withColumn(
        "turns", when(col("is_whole"), template.parse(col("text")))
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    example_stats = parsed.select(
        "conv_id",
        array_size("turns").cast("bigint").alias("turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("digest"),
        struct("n_turns", trainable_text(template).alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    replies = concat_ws("", sort_array(collect_list("reply"))["text"])
    conversation_stats = (
        example_stats.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(
            F.max("turns").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            length(replies).cast("bigint").alias("loss_chars"),
            sha2(replies, 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
            count("*").alias("n_examples"),
        )
    )
    null_id_exprs = [
        "conv_id",
        "turns",
        "digest",
        "length(reply.text)",
        "sha2(reply.text, 256)",
        "chars",
        "1",
    ]
    return conversation_stats.union(
        example_stats.where("conv_id is null").selectExpr(*null_id_exprs)
    )


def _format_conversations(
    turns: DataFrame, template: ChatTemplate, assistant: str, keep_tails: bool
) -> DataFrame:
    """Format each conversation once as ``whole``, with ``examples`` holding the offsets of each example prefix."""
    turns = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') as role", "coalesce(text, '') as text"
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.where("conv_id is not null").withColumns(
        {
            "n_turns": row_number().over(turn_window),
            "is_whole": lead("role").over(turn_window).isNull(),
        }
    )
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("n_turns")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    formatted = _format_turns(numbered, template, assistant).withColumn(
        "end", F.sum(length("piece")).over(running_window)
    )
    loss_end = col("end") - len(template.turn_end)
    loss_start = loss_end - coalesce("trainable", lit(0))
    example = struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )
    example_or_null = when(
        col("trainable").isNotNull() | (col("is_whole") & lit(keep_tails)), example
    )
    conversations = formatted.groupBy("conv_id").agg(
        concat_ws(
            "", sort_array(collect_list(struct("n_turns", "piece")))["piece"]
        ).alias("whole"),
        sort_array(collect_list(example_or_null)).alias("examples"),
    )

    # Format rows with a null id without a shuffle, which would skew them all into one partition.
    null_id_turns = turns.where("conv_id is null").withColumns(
        {"n_turns": lit(1), "is_whole": lit(True)}
    )
    null_id_turns = _format_turns(null_id_turns, template, assistant).withColumn(
        "end", length("piece").cast("bigint")
    )
    return conversations.union(
        null_id_turns.select("conv_id", "piece", array_compact(array(example_or_null)))
    )


def _format_turns(
    numbered: DataFrame, template: ChatTemplate, assistant: str
) -> DataFrame:
    """Format each turn as ``piece``. For assistant turns, ``trainable`` is the length of the escaped text."""
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    return numbered.withColumn("body", template.escape(col("text"))).select(
        "conv_id",
        "n_turns",
        "is_whole",
        concat(header, "body", lit(template.turn_end)).alias("piece"),
        when(col("role") == assistant, length("body")).alias("trainable"),
    )
