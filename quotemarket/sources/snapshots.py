"""Read and archive named deliveries, stored as one partition per crawler snapshot or one file per delivery."""

import re
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemarket.sources.files import (
    read_tables,
    list_table_paths,
    union_snapshots,
    replace_nan_with_null,
)
from quotemarket.sources.storage import Storage
from quotemarket.sources.tables import create_small_dataframe

SNAPSHOT_COLUMN = "snapshot_name"

# Month names used in snapshot names, independent of the system locale.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_DATED_NAME_PATTERN = re.compile(rf"([0-9]{{4}})_({'|'.join(MONTHS)})_([0-9]{{2}})")


def snapshot_day(name: str) -> date | None:
    """The day in a name like ``2025_March_11``; None for other names and for days that don't exist."""
    match = _DATED_NAME_PATTERN.fullmatch(name)
    if match is None:
        return None
    try:
        return date(int(match[1]), MONTHS.index(match[2]) + 1, int(match[3]))
    except ValueError:
        return None


def archive_snapshots(quotes_df: DataFrame, archive_dir: str) -> None:
    """Write quotes partitioned by snapshot. There is no shuffle, so a large snapshot is written by many tasks."""
    quotes_df.write.partitionBy(SNAPSHOT_COLUMN).parquet(archive_dir)


def _list_snapshot_folders(spark: SparkSession, archive_dir: str) -> dict[str, str]:
    prefix = f"{SNAPSHOT_COLUMN}="
    folders = (
        name for name in Storage(spark).children(archive_dir) if name.startswith(prefix)
    )
    return {
        unquote(folder.removeprefix(prefix)): f"{archive_dir}/{folder}"
        for folder in folders
    }


def list_snapshot_names(spark: SparkSession, archive_dir: str) -> list[str]:
    """Return the sorted snapshot names in an archive."""
    return sorted(_list_snapshot_folders(spark, archive_dir))


def read_deliveries(
    spark: SparkSession, folder: str, names: Sequence[str], schema: str
) -> DataFrame:
    """Read the named deliveries and union them by column name. Other deliveries' files are not listed or opened."""
    partition_paths = _list_snapshot_folders(spark, folder)
    file_paths = list_table_paths(spark, folder)
    if missing_names := sorted(set(names) - partition_paths.keys() - file_paths.keys()):
        raise FileNotFoundError(f"No deliveries named {missing_names} in {folder}")
    dfs = [create_small_dataframe(spark, [], schema)]
    if paths := [partition_paths[name] for name in names if name in partition_paths]:
        dfs.append(
            replace_nan_with_null(
                spark.read.schema(schema).option("basePath", folder).parquet(*paths)
            )
        )
    if paths := [file_paths[name] for name in names if name not in partition_paths]:
        dfs.append(read_tables(spark, paths, schema))
    return union_snapshots(dfs)


def read_latest_snapshot(
    spark: SparkSession, archive_dir: str, schema: str
) -> DataFrame:
    """Read the latest dated snapshot and add ``snapshot_date``. Return an empty DataFrame if none is dated."""
    names_by_date = {
        snapshot_date: name
        for name in _list_snapshot_folders(spark, archive_dir)
        if (snapshot_date := snapshot_day(name))
    }
    latest_date = max(names_by_date, default=None)
    df = read_deliveries(
        spark, archive_dir, [names_by_date[latest_date]] if latest_date else [], schema
    )
    return df.withColumn("snapshot_date", lit(latest_date).cast("date"))
