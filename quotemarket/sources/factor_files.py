"""Read and write the semicolon-separated file of loading factors maintained by analysts."""

from pyspark.sql import DataFrame, SparkSession

from quotemarket.operators.loadings import parse_factors
from quotemarket.sources.files import read_table, write_table
from quotemarket.sources.schemas import SCHEMAS

# The literals contain commas, so fields are separated by semicolons.
SEPARATOR = ";"


def write_factor_file(raw_df: DataFrame, path: str) -> None:
    """Export raw factor rows for editing."""
    write_table(raw_df, path, sep=SEPARATOR)


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read a factor file or table and parse it into typed factors. Empty strings are not converted to null."""
    raw_df = read_table(
        spark, path, SCHEMAS["loading_factors"], sep=SEPARATOR, multiline=None
    )
    return parse_factors(raw_df.fillna(""))
