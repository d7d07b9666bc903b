"""Manage the shared directory used for checkpoints and as the default location for job outputs."""

import os
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "QUOTEMARKET_LOCAL_DIR"
SMALL_BATCH_BYTES = 2 * 2**20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_setup_lock = threading.Lock()

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Where it is unset, a local session uses the folder in ``QUOTEMARKET_LOCAL_DIR`` or else one in its warehouse. A
    cluster is refused, because a folder on one of its machines would be lost with that machine.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = (
                os.environ.get(LOCAL_FOLDER_VARIABLE)
                or f"{spark.conf.get('spark.sql.warehouse.dir')}/_shared"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this job run under the shared directory."""
    return (
        output_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make each write in this context delete its shuffle files as soon as it completes, as ``checkpoint`` does."""
    with _setup_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _setup_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes for actions in this context, unless the session already sets a limit.

    Each batch is copied several times off-heap, and with Spark's default limit it holds all the text in a partition.
    """
    with _setup_lock:
        if was_unset := spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(_BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        if was_unset:
            with _setup_lock:
                spark.conf.unset(_BATCH_BYTES_SETTING)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss.

    The upstream shuffle files are never read again, so shuffle cleanup is enabled to free their disk space immediately.
    """
    conf = df.sparkSession.conf
    get_shared_folder(df.sparkSession)
    with _setup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # A DataFrame captures the cleanup setting at creation. toDF also assigns new expression IDs to the columns;
            # with the old ones, Spark can fail to join the result back to its source.
            aliased_df = df.toDF(*df.columns)
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return aliased_df.checkpoint()


def compact_checkpoint(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which encodes a repeated value in a few bits instead of 8+ bytes."""
    spark = df.sparkSession
    checkpoint_dir = resolve_output_folder(spark, "rows")
    with freeing_shuffles(spark):
        df.write.parquet(checkpoint_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(checkpoint_dir)


class TemporaryCheckpoints:
    """Context manager for checkpoints that are deleted on exit. It only deletes checkpoints that it created."""

    def __init__(self):
        self._made = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._discard(keep=0)

    def add(self, df: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint(df)
        spark = df.sparkSession
        checkpoint_dir = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir)
        self._made.append((path.getFileSystem(spark._jsc.hadoopConfiguration()), path))
        return checkpointed_df

    def supersede(self, df: DataFrame) -> DataFrame:
        """Like ``add``, but delete all earlier checkpoints once the new one is complete."""
        checkpointed_df = self.add(df)
        self._discard(keep=1)
        return checkpointed_df

    def _discard(self, keep: int) -> None:
        while len(self._made) > keep:
            fs, path = self._made.pop(0)
            fs.delete(path, True)
