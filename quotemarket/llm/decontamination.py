"""Detect and remove benchmark contamination in training documents using only built-in DataFrame functions.

The hashes of the benchmark's word n-grams are broadcast and joined map-side against every document's n-grams. Hash
matches are then verified against the n-gram text, and only matches are shuffled. If the hash set is still too large to
broadcast, it is split into shards, each of which requires a scan of the documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    least,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from quotemarket.llm.frames import join_results, document_key
from quotemarket.llm.words import (
    SEPARATORS,
    WORD,
    split_by_hash,
    normalised_words,
    sliding_windows,
    window_text,
    with_empty_window,
)
from quotemarket.operators.bounded import checkpoint_join_side
from quotemarket.sources.files import union_snapshots
from quotemarket.sources.workspace import checkpoint

WINDOW_WORDS = 10
# Number of hashes per broadcast shard, which gives a hash table of about 200 MB.
SLICE_HASHES = 4_000_000
# Broadcast the n-gram index for verification up to this size. Above it, use a sort-merge join.
BROADCAST_BYTES = 64 * 2**20

# Overhead per n-gram entry, excluding its text and item ids.
_ENTRY_BYTES = 128


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Matching ignores ASCII case and punctuation. An n-gram is ``width`` consecutive words of an item, or the entire
    item if it is shorter. Added columns: ``n_words``; ``n_hit``, the number of words covered by any match; ``spans``,
    the matched runs as word offsets ``start`` and ``end`` (exclusive); sorted ``item_ids``; and ``contaminated``.

    Null and empty texts have no words in either input. Items with a null id still match but are not listed; duplicate
    item ids are listed once. Each document row is checked on its own full text, regardless of id or length. An empty
    benchmark marks nothing as contaminated, and empty ``docs`` produces no rows.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        counts = {name: result[name].cast("bigint") for name in ("n_words", "n_hit")}
        return {
            **counts,
            "spans": result["spans"],
            "item_ids": result["item_ids"],
            "contaminated": result["n_hit"] > 0,
        }

    return join_results(
        docs,
        document_key(),
        _aggregate_hits(_find_verified_hits(docs, benchmark, width, counting=True)),
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, leaving the others unchanged."""
    contaminated_keys = checkpoint_join_side(
        _find_verified_hits(docs, benchmark, width).select("key").distinct()
    )
    return docs.join(
        contaminated_keys,
        document_key().eqNullSafe(contaminated_keys["key"]),
        "left_anti",
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping every row."""

    def build_columns(result: Column) -> dict[str, Column]:
        spans = result["spans"]

        def build_span_mask(span: Column, index: Column) -> Column:
            gap = span["start"] - coalesce(get(spans, index - 1)["end"], lit(0))
            return concat(
                array_repeat(lit(0), gap),
                array_repeat(lit(1), span["end"] - span["start"]),
            )

        prefix = regexp_extract("text", f"^[{SEPARATORS}]*", 0)
        tokens = regexp_extract_all("text", lit(f"{WORD}[{SEPARATORS}]*"), 0)
        mask = flatten(transform(spans, build_span_mask))
        clean_tokens = zip_with(
            tokens, mask, lambda token, is_hit: when(~is_hit.eqNullSafe(1), token)
        )
        return {
            "text": when(spans.isNull(), col("text")).otherwise(
                concat_ws("", prefix, clean_tokens)
            )
        }

    return join_results(
        docs,
        document_key(),
        _aggregate_hits(_find_verified_hits(docs, benchmark, width)),
        build_columns,
    )


def _build_window_index(benchmark: DataFrame, width: int) -> DataFrame:
    """Build an index with one row per ``hash``, where ``items`` maps each n-gram with that hash to its item ids."""
    items = benchmark.select("item_id", normalised_words(col("text")).alias("words"))
    ngrams = sliding_windows(items, array(least(size("words"), lit(width))))
    ngrams = ngrams.select("hash", "width", window_text().alias("window"), "item_id")
    distinct_ngrams = ngrams.groupBy("hash", "width", "window").agg(
        collect_set("item_id").alias("ids")
    )
    return distinct_ngrams.groupBy("hash").agg(
        map_from_entries(collect_list(struct("window", "ids"))).alias("items"),
        collect_set("width").alias("widths"),
        F.sum(octet_length("window") + 8 * size("ids") + _ENTRY_BYTES).alias("bytes"),
    )


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, width: int, counting: bool = False
) -> DataFrame:
    """Find verified benchmark n-gram matches. With ``counting``, also emit one ``n_words`` row per document."""
    ngram_index = checkpoint(_build_window_index(benchmark, width))
    num_hashes, index_bytes, widths = ngram_index.agg(
        count("*"), F.sum("bytes"), flatten(collect_set("widths"))
    ).first()
    tokenized_docs = docs.select(
        document_key().alias("key"), normalised_words(col("text")).alias("words")
    )

    shards = split_by_hash(ngram_index.select("hash"), num_hashes / SLICE_HASHES)
    hits = []
    for hashes in map(with_empty_window, shards):
        ngrams = sliding_windows(
            tokenized_docs, {*widths, 0} if counting and not hits else set(widths)
        )
        # Zero-width n-grams all share one hash. Rehash them by document key to avoid join skew.
        salted_hash = expr("if(width = 0, xxhash64(key), hash) as hash")
        candidates = ngrams.join(broadcast(hashes), "hash").select(
            "key",
            size("words").alias("n_words"),
            "start",
            "width",
            salted_hash,
            window_text().alias("text"),
        )
        hits.append(candidates if len(shards) == 1 else checkpoint(candidates))

    ngram_index = ngram_index.select("hash", "items")
    ngram_index = (
        broadcast(ngram_index)
        if (index_bytes or 0) <= BROADCAST_BYTES
        else ngram_index.hint("merge")
    )
    verified = (
        union_snapshots(hits)
        .join(ngram_index, "hash", "left")
        .withColumn("ids", try_element_at("items", "text"))
    )
    return verified.select("key", "n_words", "start", "width", "ids").where(
        "ids is not null or width = 0"
    )


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits to one row per document ``key``. Array sizes are bounded by the document and benchmark sizes."""
    positions_sql = "if(width > 0, sequence(start, start + width - 1), null)"
    doc_hits = hits.groupBy("key", "n_words").agg(
        expr(
            f"sort_array(array_distinct(flatten(collect_set({positions_sql})))) as hit"
        ),
        expr("sort_array(array_distinct(flatten(collect_set(ids)))) as item_ids"),
    )
    positions = col("hit")
    starts = F.filter(
        positions,
        lambda position, index: ~get(positions, index - 1).eqNullSafe(position - 1),
    )
    ends = F.filter(
        positions,
        lambda position, index: ~get(positions, index + 1).eqNullSafe(position + 1),
    )
    spans = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
    return doc_hits.select(
        "key",
        "n_words",
        size(positions).alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )
