"""Predefined corpus jobs. Each takes a SparkSession and a data directory and reports on every row of its table."""

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from quotemarket.llm.decontamination import mark_contamination
from quotemarket.llm.jaccard import find_jaccard_components
from quotemarket.llm.language import identify_language, train_language_model
from quotemarket.llm.lexical_search import LexicalIndex
from quotemarket.llm.license_templates import FAMILY_NAMES
from quotemarket.llm.licenses import scan_licenses
from quotemarket.llm.lines import dedupe_lines
from quotemarket.llm.mixing import Mixture, cycling_weights, plan_mix
from quotemarket.llm.pii import DETECTORS, find_personal_data
from quotemarket.llm.tables import load_table
from quotemarket.llm.top_k import quantise, top_k_search
from quotemarket.llm.urls import (
    LOW_VALUE_RULES,
    classify_urls,
    create_rule_table,
    site_rule,
)
from quotemarket.llm.warc import (
    fetch_records,
    normalise_archives,
    read_index,
    write_archives,
)
from quotemarket.operators.bounded import repartition_if_small
from quotemarket.sources.workspace import resolve_output_folder

TRAINING_MIXTURE = Mixture(cycling_weights([3, 1, 2]), budget=1.5, max_epochs=2)

SITE_RULES = (
    site_rule("block", "net"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)


def read_reference_sql(name: str) -> str:
    """Read the DuckDB query that serves as an independent reference implementation of the job ``name``."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates, linking documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_jaccard_components(_load_documents(spark, data_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of plain-text PII per document, plus all ``spans``, including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    all_spans = col("personal_data")
    plain_spans = F.filter(all_spans, lambda span: ~span.disguised)

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_plain_spans, DETECTORS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        (size(all_spans) - size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match positions for the four common license families, all labels, and the best score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("licenses")
    family_matches = F.filter(matches, lambda match: match.template < len(FAMILY_NAMES))
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("bigint").alias("n_base"),
        array_min(family_matches["start"]).cast("bigint").alias("first_word"),
        array_max(family_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from model training."""
    docs = _load_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    )
    model = train_language_model(docs.where("not held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 others by inner product, with components quantised to steps of 1/64."""
    vectors = load_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantise(col("embedding"), 64)
    )
    return top_k_search(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's source target and the number of words it contributes to the training mixture."""
    mix_plan = plan_mix(_load_documents(spark, data_dir), TRAINING_MIXTURE)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to the low-value page patterns."""
    verdicts = classify_urls(
        load_table(spark, data_dir, "pages"),
        create_rule_table(spark, (*SITE_RULES, *LOW_VALUE_RULES)),
    )
    site_match = when(col("rule").isin([rule.name for rule in SITE_RULES]), col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site_match.alias("rule"),
        "verdict",
        col("rule").alias("reason"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit per 20 characters of an earlier line, and report each document's duplicates."""
    return dedupe_lines(_load_documents(spark, data_dir)).select(
        "doc_id", "text", "exact_repeats", "near_repeats"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which benchmark items match."""
    marked = mark_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    items = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisits, make the archives seekable, and read all records back."""
    folder = resolve_output_folder(spark, "web-archives", output_dir)
    pages = load_table(spark, data_dir, "pages")
    normalise_archives(
        write_archives(pages, f"{folder}/streams", datetime.now(UTC)),
        f"{folder}/seekable",
    )
    records = fetch_records(read_index(spark, f"{folder}/seekable"))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def ranked_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all documents and return the top 50 by BM25 score for each benchmark item."""
    index = LexicalIndex.build(
        _load_documents(spark, data_dir),
        f"{resolve_output_folder(spark, 'search', output_dir)}/index",
    )
    return index.search(load_table(spark, data_dir, "benchmark"), k=50)
