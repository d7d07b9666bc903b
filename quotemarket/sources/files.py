"""Read and write CSV, JSON and Parquet, inferring the format from the file extension."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quotemarket.functions.columns import column, deduplicate_column_names, quoted
from quotemarket.operators.cleaning import drop_duplicate_columns
from quotemarket.sources.storage import Storage

FORMATS = ("csv", "json", "parquet")

# Candidate field separators, in tie-breaking order.
SEPARATORS = (",", ";", "\t")

# By default, Spark's text writers truncate timestamps to milliseconds, trim values and escape quotes with a backslash.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}


def infer_file_format(path: str) -> str:
    """Infer the file format from the path's extension."""
    suffix = PurePosixPath(path).suffix.removeprefix(".").lower()
    if suffix not in FORMATS:
        raise ValueError(
            f"Unknown suffix in {path!r}; expected one of {', '.join(FORMATS)}"
        )
    return suffix


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, {dtype}(null)) as {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def detect_delimiter(spark: SparkSession, path: str) -> str:
    """Return the most frequent separator in the file's header line."""
    header = spark.read.text(path).first()
    return max(SEPARATORS, key=(header.value if header else "").count)


def find_multiline_csv_files(spark: SparkSession, path: str) -> list[str]:
    """Return the CSV files with multiline quoted fields. The collected list is bounded by Spark's own file listing."""
    unbalanced_quotes_df = spark.read.text(path).where(
        """regexp_count(value, '"') % 2 = 1"""
    )
    return [
        file_path
        for (file_path,) in unbalanced_quotes_df.select("_metadata.file_path")
        .distinct()
        .collect()
    ]


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    sep: str,
    multiline: bool | None,
) -> DataFrame:
    separator = detect_delimiter(spark, path) if sep == "auto" else sep
    multiline_files = find_multiline_csv_files(spark, path) if multiline is None else []
    options = {
        **_CSV_OPTIONS,
        "sep": separator,
        "multiLine": bool(multiline or multiline_files),
    }

    def read_with_schema(file_schema: StructType) -> DataFrame:
        default_df, single_line_df = (
            spark.read.options(**options | overrides).csv(path, file_schema)
            for overrides in ({}, {"multiLine": False})
        )
        if not multiline_files:
            return default_df
        # Spark uses these filters for file pruning, so each file is opened by only one of the two readers.
        is_multiline_default, is_multiline_single = (
            df.metadataColumn("_metadata")["file_path"].isin(multiline_files)
            for df in (default_df, single_line_df)
        )
        return default_df.where(is_multiline_default).union(
            single_line_df.where(~is_multiline_single)
        )

    if schema is None:
        return read_with_schema(
            spark.read.options(**options, inferSchema=True).csv(path).schema
        )
    # Spark applies a CSV schema by position, so reorder the declared fields to match the header.
    header = (
        spark.read.options(**{**options, "header": False}).csv(path).fillna("").first()
        or schema.names
    )
    header_names = dict(zip(deduplicate_column_names(header), header, strict=True))
    declared_types = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [
            StructField(unique_name, declared_types.get(name, StringType()))
            for unique_name, name in header_names.items()
        ]
    )
    df = read_with_schema(file_schema)
    declared_columns = [
        column(unique_name).alias(name)
        for unique_name, name in header_names.items()
        if name in declared_types
    ]
    df = drop_duplicate_columns(df.select(declared_columns))
    return df.select(*(quoted(name) for name in schema.names if name in df.columns))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    multiline: bool | None = False,
) -> DataFrame:
    """Read a file, or a folder of files with the same schema, replacing NaN with null.

    A declared ``schema`` is matched by column name, using the first occurrence of a duplicate name. For CSV,
    ``sep="auto"`` detects the separator. ``multiline`` allows line breaks in quoted fields at the cost of reading each
    file in a single task; if None, a scan detects the files that need it, and all others remain splittable.
    """
    file_format = infer_file_format(path)
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if file_format == "csv":
        return replace_nan_with_null(
            _read_csv(spark, path, parsed_schema, sep, multiline)
        )
    return replace_nan_with_null(spark.read.load(path, file_format, parsed_schema))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), sep: str = ","
) -> None:
    """Write a DataFrame to a new folder in the format of its extension, preserving strings and timestamps exactly."""
    file_format = infer_file_format(path)
    options = {
        **_WRITE_OPTIONS[file_format],
        **({"sep": sep} if file_format == "csv" else {}),
    }
    df.write.save(path, file_format, partitionBy=list(partition_by) or None, **options)


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def union_snapshots(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_tables(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    multiline: bool | None = None,
) -> DataFrame:
    """Read files of any supported format and separator into one DataFrame with the declared schema.

    CSV cannot distinguish empty strings from null, so empty strings are converted to null for all formats.
    """
    parsed_schema = StructType.fromDDL(schema)
    df = union_snapshots(
        read_table(spark, path, parsed_schema, "auto", multiline) for path in paths
    )
    return df.to(parsed_schema).replace("", None)


def list_table_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the paths of a folder's CSV, JSON and Parquet tables, keyed by file name without extension."""
    entries = map(PurePosixPath, Storage(spark).children(folder))
    return {
        entry.stem: f"{folder}/{entry}"
        for entry in entries
        if entry.suffix[1:].lower() in FORMATS
    }


def load_dimensions(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, StructType | str] | None = None,
) -> dict[str, DataFrame]:
    """Load every table in a folder, keyed by file stem. The schema is inferred where none is declared."""
    return {
        name: read_table(spark, path, (schemas or {}).get(name), sep="auto")
        for name, path in list_table_paths(spark, folder).items()
    }
