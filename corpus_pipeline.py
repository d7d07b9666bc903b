"""Training corpus pipeline: language identification, line and document deduplication, decontamination and mixing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages handle empty
tables, nulls in any column and duplicate rows, and pass extra columns through. Texts are processed without truncation,
and deduplication keeps the line or document with the smallest id. The last stage overwrites any existing ``copy_no``
column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quotemarket.llm.decontamination import drop_contaminated
from quotemarket.llm.jaccard import drop_near_duplicates
from quotemarket.llm.jobs import TRAINING_MIXTURE
from quotemarket.llm.language import drop_unidentified, train_language_model
from quotemarket.llm.lines import drop_repeated_lines
from quotemarket.llm.mixing import mix_sources
from quotemarket.llm.tables import load_table
from quotemarket.operators.bounded import repartition_if_small
from quotemarket.sources.workspace import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or no likely language."""
    return drop_unidentified(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that end up empty, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no id or no words are not clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the training mixture weights and add ``copy_no``. Documents with no words are dropped."""
    return mix_sources(docs, TRAINING_MIXTURE)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet and reloading it for the next stage."""
    output_root = resolve_output_folder(spark, "corpus_pipeline", output_dir)
    docs = repartition_if_small(load_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
