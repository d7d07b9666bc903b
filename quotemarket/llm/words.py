"""Column expressions for word tokenisation and sliding windows (n-grams)."""

import math
from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    translate,
    when,
    xxhash64,
)

# Non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"
NON_WHITESPACE_TOKEN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only equivalent on ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalised_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters and dropping ASCII punctuation. Null gives an empty array."""
    return regexp_extract_all(ascii_lower(coalesce(text, lit(""))), lit(WORD), 0)


def word_count(text: Column, pattern: str = WORD) -> Column:
    """Return the number of words as a bigint, or 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(pattern)).cast("bigint")


def sliding_windows(texts: DataFrame, widths: Column | Collection[int]) -> DataFrame:
    """Explode the ``words`` array into one row per window, with its ``width``, zero-based ``start`` and ``hash``.

    ``widths`` is either a fixed collection or a per-row array column. Spark's generated code passes ``words`` by
    reference, so a broadcast join and ``window_text`` can safely follow; drop the array before any other operation, or
    it is copied once per window. A width of 0 in a fixed collection adds one empty window per text, which can carry
    text-level results.
    """
    widths = (
        array_remove(widths, 0)
        if isinstance(widths, Column)
        else lit(sorted(widths)).cast("array<int>")
    )
    last_start = expr("if(width = 0, 0, size(words) - width)")
    return (
        texts.withColumn("width", explode(widths))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("hash", xxhash64(_window_words()))
    )


def split_by_hash(windows: DataFrame, size_ratio: float) -> list[DataFrame]:
    """Split windows by ``hash`` into buckets that fit a size limit. ``size_ratio`` is total size over that limit."""
    # Spark would propagate even an always-true filter to the other side of a join and hash each window twice.
    num_buckets = math.ceil(size_ratio)
    return (
        [
            windows.where(f"pmod(hash, {num_buckets}) = {bucket}")
            for bucket in range(num_buckets)
        ]
        if num_buckets > 1
        else [windows]
    )


def with_empty_window(windows: DataFrame) -> DataFrame:
    """Append a row with the ``hash`` of the empty window and nulls in all other columns."""
    empty_window = windows.sparkSession.range(1, numPartitions=1).select(
        xxhash64(array()).alias("hash")
    )
    return windows.unionByName(empty_window, allowMissingColumns=True)


def window_text() -> Column:
    """Return the space-separated words of a window produced by ``sliding_windows``."""
    return concat_ws(" ", _window_words())


def _window_words() -> Column:
    return F.slice("words", col("start") + 1, col("width"))
