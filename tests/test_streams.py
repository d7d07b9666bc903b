import json
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from quotemarket.market import price_columns
from quotemarket.plans import sql_text
from quotemarket.sources.schemas import SCHEMAS
from quotemarket.streaming import offers, runtime
from tests.support import query, collect_tuples


def write_and_stream_offers(spark, input_dir, ids, crawl_date="2025.03.01"):
    prices = {
        column: lit(100.0 + i)
        for i, column in enumerate(price_columns("basic").values())
    }
    df = spark.createDataFrame(
        [(case_id, crawl_date) for case_id in ids],
        "id_case bigint, crawling_date string",
    )
    df.withColumns(prices).coalesce(1).write.mode("append").parquet(input_dir)
    return runtime.read_stream(
        spark, input_dir, SCHEMAS["site_offers"], files_per_batch=1
    )


def test_rank_counts_include_late_offers_and_ignore_duplicates_after_restart(
    spark, tmp_path
):
    for ids, crawl_date in (
        ([1, 2], "2025.03.01"),
        ([2], "2025.03.01"),
        ([3], "2020.01.31"),
        ([4], "2025.02.30"),
    ):
        stream_df = write_and_stream_offers(spark, f"{tmp_path}/inbox", ids, crawl_date)
        if ids[-1] != 3:
            offers.track_monthly_ranks(
                stream_df, price_columns("basic"), str(tmp_path)
            ).awaitTermination()
    assert collect_tuples(
        offers.read_monthly_rank_shares(spark, str(tmp_path)).where("price_rank = 1")
    ) == [
        ("2020-01", 1, "arvix", 1, 100.0),
        ("2025-03", 1, "arvix", 2, 100.0),
        ("unknown", 1, "arvix", 1, 100.0),
    ]


def test_deduplicate_locally_keeps_hot_keys_once_per_partition(spark):
    skewed_df = spark.range(0, 120_000, 1, 2).selectExpr(
        "case id % 3 when 0 then -1 when 1 then id end as id_case"
    )
    counts = dict(
        runtime.deduplicate_locally(skewed_df, "id_case")
        .groupBy("id_case")
        .count()
        .collect()
    )
    assert counts.pop(-1) == counts.pop(None) == 2 and counts == dict.fromkeys(
        range(1, 120_000, 3), 1
    )
