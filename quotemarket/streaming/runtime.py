"""Helpers for replaying stored tables as streams and running resumable streaming queries."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemarket.sources.files import replace_nan_with_null
from quotemarket.sources.generations import VersionedStore
from quotemarket.sources.storage import Storage

# Duplicates can arrive arbitrarily late, so IDs are never evicted from state. RocksDB stores them on executor disk
# instead of the heap, and changelog checkpointing uploads only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_FILES_PER_BATCH = 2000
MAX_BYTES_PER_BATCH = 2**38

# By default Spark skips files a week older than the newest one, but late-arriving files must always be processed.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_stream_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files anywhere under ``input_dir``, replacing NaN with null."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        **_NO_FILE_AGE_LIMIT,
    )
    return replace_nan_with_null(reader.schema(schema).parquet(input_dir))


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    columns: Sequence[str],
    staging_dir: str,
    batches: int = 3,
) -> DataFrame:
    """Stream selected columns of a stored table in roughly ``batches`` or more micro-batches, given enough files.

    A directory is streamed in place; files may be added to it but not modified. A single-file table cannot be read
    incrementally, so each version of it is split once into multiple files in ``staging_dir``.
    """
    storage = Storage(spark)
    if storage.is_folder(path):
        bytes_per_batch = min(storage.size(path) // batches + 1, MAX_BYTES_PER_BATCH)
        reader = spark.readStream.schema(schema).options(
            maxBytesPerTrigger=bytes_per_batch, **_NO_FILE_AGE_LIMIT
        )
        return replace_nan_with_null(reader.parquet(path).select(*columns))

    staging_store = VersionedStore(spark, staging_dir)
    reader = spark.read.schema(schema)
    source_version = [
        *spark.read.load(path, "binaryFile")
        .selectExpr("length", "unix_millis(modificationTime)")
        .first()
    ]
    if (
        next((metadata.get("version") for _, metadata in staging_store.history()), None)
        != source_version
    ):
        source_df = reader.parquet(path).select(
            *columns, (col("_metadata.row_index") % batches).alias("part")
        )
        with staging_store.publish(version=source_version) as version_dir:
            source_df.write.parquet(version_dir, partitionBy="part")
    files_per_batch = min(
        max(
            ceil(len(reader.parquet(staging_store.current()).inputFiles()) / batches), 1
        ),
        MAX_FILES_PER_BATCH,
    )
    return read_stream(spark, staging_dir, schema, files_per_batch).select(*columns)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key."""
    return deduplicate_locally(stream_df, key).dropDuplicates([key])


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicates in the same or consecutive Arrow batches of a task. Works on streams and uses no state store.

    Streaming deduplication shuffles all rows for a key to the task that holds its state, with no partial aggregation.
    This map-side step limits skew, as each input task emits a hot key only about once.
    """
    return df.mapInArrow(partial(_drop_recent_duplicates, key), df.schema)


def _drop_recent_duplicates(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    previous_keys = None
    for batch in batches:
        encoded_keys = batch[key].dictionary_encode("encode")
        unique_rows = batch.take(np.unique(encoded_keys.indices, return_index=True)[1])
        yield (
            unique_rows
            if previous_keys is None
            else unique_rows.filter(
                pc.invert(pc.is_in(unique_rows[key], previous_keys))
            )
        )
        previous_keys = encoded_keys.dictionary


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults just long enough for a starting query to copy them. User settings take precedence."""
    defaults = dict(_STATE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each shuffle partition has its own state store, and Spark's default count is far too high for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query whose checkpoint is stored under ``output_dir``.

    The query polls for new files every ``trigger_interval``, such as '1 minute'. If no interval is given, it processes
    all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _temporary_state_settings(spark):
        return (
            writer.option("checkpointLocation", f"{output_dir}/progress")
            .trigger(**trigger)
            .start()
        )


def append_to_table(
    stream_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start appending a stream to the Parquet table in ``output_dir``, partitioned by ``status`` if present."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/table"
    )
    return start(
        stream_df.sparkSession,
        writer.partitionBy("status") if "status" in stream_df.columns else writer,
        output_dir,
        trigger_interval,
    )


def append_available_now(stream_df: DataFrame, output_dir: str) -> DataFrame:
    """Append all available data to the table in ``output_dir`` and return the full table."""
    append_to_table(stream_df, output_dir).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{output_dir}/table"
    )
