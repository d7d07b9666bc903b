"""Schemas and loader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemarket.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its stored schema, which includes at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))
