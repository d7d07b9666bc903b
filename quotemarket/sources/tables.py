"""Load the raw input tables from a data directory."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemarket.sources.files import read_table
from quotemarket.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, replacing NaN with null."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


class TableCatalog(Mapping[str, DataFrame]):
    """Mapping from name to DataFrame for the raw tables in a directory. Tables are loaded lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return load_table(self._spark, self._data_dir, name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of config or metadata rows via Arrow, so it needs no Python worker and has a known size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
