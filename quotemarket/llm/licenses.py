"""Detect license names and notices by diagonal voting, using only DataFrame functions.

A word k-gram that matches at document position ``d`` and template position ``t`` votes for the diagonal ``d - t``.
A verbatim copy has all its matches on one diagonal; each inserted or deleted word shifts later matches to a
neighbouring one. Neighbouring diagonals are therefore merged into spans, which are kept if enough of their words match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quotemarket.llm.frames import join_results, document_key, create_literal_table
from quotemarket.llm.license_templates import TEMPLATES, Template
from quotemarket.llm.words import (
    split_by_hash,
    normalised_words,
    sliding_windows,
    window_text,
    with_empty_window,
)
from quotemarket.sources.files import write_and_reload, union_snapshots
from quotemarket.sources.workspace import resolve_output_folder

# Template k-grams are broadcast at about 30 bytes per character. Above this many characters, they are sent in slices.
SLICE_CHARS = 4_000_000

_TEMPLATE_COLUMNS = ("template", "label", "length", "min_score")
_MATCH_COLUMNS = ("key", "n_words", *_TEMPLATE_COLUMNS)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_drift: int = 5,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of template matches ordered by position, to each row.

    A match has ``start`` and exclusive ``end`` word offsets, the ``template`` index and ``label``, and a ``score``: the
    number of words covered by matching k-grams divided by the longer of the template and the span. Matching ignores
    ASCII case and punctuation. Diagonals up to ``max_drift`` apart are merged, except for exact-match templates.

    Null and empty texts have no words and no matches. Each row is matched on its own full text, regardless of id or
    length. An empty template list produces no matches, and empty input returns no rows.
    """
    ngrams = _build_template_ngrams(docs.sparkSession, templates, k)
    slices = split_by_hash(
        ngrams, sum(len(template.text) for template in templates) / SLICE_CHARS
    )
    diagonals = [_match_diagonals(docs, ngram_slice) for ngram_slice in slices]
    if len(slices) > 1:
        diagonals = [
            write_and_reload(
                df, resolve_output_folder(docs.sparkSession, "license-votes")
            )
            for df in diagonals
        ]
    spans = _score_spans(union_snapshots(diagonals), max_drift)
    match = when(
        expr("score >= min_score and score > 0"),
        struct("start", "end", "template", "label", "score"),
    )
    matches = spans.groupBy("key", "n_words").agg(
        sort_array(collect_list(match)).alias("licenses")
    )
    return join_results(
        docs,
        document_key(),
        matches,
        lambda row: {name: row[name] for name in ("n_words", "licenses")},
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Return each template's k-grams with their ``offset``. A template shorter than ``k`` words is a single n-gram."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_literal_table(
        spark, rows, "template int, label string, text string, min_score double"
    )
    templates_df = templates_df.withColumn(
        "words", normalised_words(col("text"))
    ).withColumn("length", size("words"))
    ngrams = sliding_windows(templates_df, array(least("length", lit(k))))
    return ngrams.select(
        *_TEMPLATE_COLUMNS,
        "hash",
        "width",
        col("start").alias("offset"),
        window_text().alias("gram"),
    )


def _match_diagonals(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Collect the matched template word positions as ``confirmed``, per document, template and ``diagonal``.

    The empty window matches no template. It ensures that every document keeps a row with its ``n_words``.
    """
    widths = ngrams.agg(collect_set("width")).first()[0]
    tokens = docs.select(
        document_key().alias("key"), normalised_words(col("text")).alias("words")
    )
    matches = sliding_windows(tokens, {0, *widths}).join(
        broadcast(with_empty_window(ngrams.drop("width"))), "hash"
    )
    matches = matches.withColumn("n_words", size("words").cast("bigint"))
    # Compare the actual text to rule out hash collisions.
    positions = when(
        window_text() == col("gram"), expr("sequence(offset, offset + width - 1)")
    )
    matches = matches.select(
        *_MATCH_COLUMNS,
        expr("start - offset as diagonal"),
        positions.alias("confirmed"),
    )
    return matches.groupBy(*_MATCH_COLUMNS, "diagonal").agg(
        _union_positions(col("confirmed")).alias("confirmed")
    )


def _score_spans(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge neighbouring diagonals into spans and compute each span's match ``score``."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    allowed_drift = when(col("min_score") < 1, max_drift).otherwise(0)
    is_new_span = col("diagonal") - lag("diagonal").over(window) > allowed_drift
    with_span_ids = diagonals.withColumn("apart", is_new_span).withColumn(
        "span", count_if("apart").over(window)
    )
    spans = with_span_ids.groupBy(*_MATCH_COLUMNS, "span").agg(
        _union_positions(col("confirmed")).alias("in_template"),
        _union_positions(
            transform("confirmed", lambda offset: offset + col("diagonal"))
        ).alias("in_document"),
    )
    start = array_min("in_document")
    end = array_max("in_document") + 1
    score = least(size("in_template"), size("in_document")) / greatest(
        "length", end - start
    )
    return spans.withColumns({"start": start, "end": end, "score": score})


def _union_positions(positions: Column) -> Column:
    return array_distinct(flatten(collect_set(positions)))
