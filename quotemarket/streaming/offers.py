"""Streaming jobs for crawled offers. Redelivered offers are deduplicated, and late offers are processed normally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from quotemarket.functions.dates import normalise_date
from quotemarket.functions.prices import cheapest_insurers
from quotemarket.operators.market_views import rank_counts, rank_distribution
from quotemarket.operators.pricing import (
    Package,
    final_price,
    floor_price,
    kernel_price,
)
from quotemarket.sources.generations import VersionedStore
from quotemarket.sources.tables import create_small_dataframe
from quotemarket.streaming.runtime import deduplicate_stream, start

_COUNTS_SCHEMA = "crawl_month string, price_rank int, insurer string, quotes bigint"


def compute_base_prices(offers: DataFrame, package: Package) -> DataFrame:
    """Compute each quote's price before risk adjustments, along with the competitors it is based on."""
    components_df = deduplicate_stream(offers, "id_case").select(
        "id_case",
        cheapest_insurers(package.kernel_prices, package.top_k).alias(
            "kernel_insurers"
        ),
        kernel_price(package).alias("kernel_price"),
        floor_price(package).alias("floor_price"),
    )
    return components_df.withColumn(
        "base_price", final_price("kernel_price", "floor_price")
    )


def track_monthly_ranks(
    offers: DataFrame,
    price_columns: Mapping[str, str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains quote counts by month, price rank and insurer in ``output_dir``.

    Each micro-batch republishes all counts (a few dozen rows per month), so replaying a batch is idempotent.
    """
    month = coalesce(normalise_date("crawling_date", ".", "yyyy-MM"), lit("unknown"))
    counts_df = rank_counts(
        deduplicate_stream(offers, "id_case").withColumn("crawl_month", month),
        price_columns,
        ["crawl_month"],
    )
    store = VersionedStore(offers.sparkSession, f"{output_dir}/counts")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.publish(batch=batch_id) as version_dir:
            batch_df.write.parquet(f"{version_dir}/rows")

    return start(
        offers.sparkSession,
        counts_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        output_dir,
        trigger_interval,
    )


def read_monthly_rank_shares(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest ``track_monthly_ranks`` counts and add each insurer's percentage share per month and rank."""
    version_dir = VersionedStore(spark, f"{output_dir}/counts").current()
    if version_dir is None:
        return rank_distribution(
            create_small_dataframe(spark, [], _COUNTS_SCHEMA), ["crawl_month"]
        )
    return rank_distribution(
        spark.read.schema(_COUNTS_SCHEMA).parquet(f"{version_dir}/rows"),
        ["crawl_month"],
    )
