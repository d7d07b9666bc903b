"""DataFrame helpers for processing a subset of columns and joining the results back without name collisions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline, xxhash64
from pyspark.sql.types import ArrayType, StructType

from quotemarket.functions.columns import nested_literal
from quotemarket.sources.storage import Storage
from quotemarket.sources.workspace import (
    checkpoint,
    freeing_shuffles,
    get_shared_folder,
)

# Maximum number of keys to broadcast. This many bigint keys make a hash table of about 100 MB.
BROADCAST_KEYS = 2_000_000

_FAST_WRITE_OPTIONS = {
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def document_key() -> Column:
    """Return a composite key of id and text hash that distinguishes documents with null or duplicate ids."""
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until it differs from every column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    rows: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``rows`` and add the columns that ``build_columns`` derives from each match.

    ``results`` must be unique on its ``key`` column. ``build_columns`` receives the matching row as a struct, or null
    if there is no match. The null-safe join condition forces Spark to reshuffle the results, so that adaptive query
    execution can split a skewed key in ``rows``.
    """
    key_col = unique_column_name(rows, "_key")
    result_col = unique_column_name(rows, "_found")
    structs = results.select(F.struct("*").alias(result_col))
    joined = rows.withColumn(key_col, key).join(
        structs, col(key_col).eqNullSafe(col(result_col)["key"]), "left"
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose key is (or, with ``left_anti``, is not) in ``keys``, a DataFrame with one bigint column.

    Counts the keys to choose a strategy: a broadcast join up to ``BROADCAST_KEYS``, and a sort-merge join above that.
    """
    key_col = unique_column_name(rows, "_listed")
    keys_df = checkpoint(keys.toDF(key_col))
    hinted_keys = (
        broadcast(keys_df)
        if keys_df.count() <= BROADCAST_KEYS
        else keys_df.hint("merge")
    )
    return rows.join(hinted_keys, key == col(key_col), how)


@contextmanager
def scratch_table(rows: DataFrame, name: str, compression: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet under the shared folder. Unlike a checkpoint, it is deleted on exit."""
    spark = rows.sparkSession
    storage = Storage(rows.sparkSession)
    folder = storage.new_folder(get_shared_folder(spark), name)
    try:
        with freeing_shuffles(spark):
            rows.write.options(**_FAST_WRITE_OPTIONS).parquet(
                folder, compression=compression
            )
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        storage.discard_own_folder(folder)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers are reused and would otherwise idle at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches, in order, into slices with under ``size`` bytes of ``column``, not counting their first row."""
    for batch in filter(len, batches):
        slice_ids = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().cumsum() // size
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(batch)]
        ):
            yield batch[start:end]


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of configuration rows that is embedded in the query plan as a literal."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, ArrayType(struct)))
    )
