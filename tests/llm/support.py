"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemarket.llm.tables import SCHEMAS
from quotemarket.sources.tables import create_small_dataframe

# Names that the operators use for internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "_FOUND",
    "_listed",
    "_guess",
    "_cell",
    "_start",
    "_place",
    "words",
    "hash",
    "start",
    "width",
    "owner",
    "digest",
    "first",
    "count",
    "token",
    "a.b",
)


def table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that test for name collisions."""
    extra_columns = (lit("extra").alias(name) for name in COLLIDING_COLUMNS)
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(2)
        .select("*", *extra_columns)
    )


def assert_extra_columns_preserved(rows: Sequence[dict]) -> None:
    assert rows
    assert all(row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS)


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: Sequence[str], num_edits: int, alphabet: Sequence[str]
) -> list[str]:
    """Return a copy of ``tokens`` with ``num_edits`` random insertions, deletions or substitutions."""
    result = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        result[position : position + num_deleted] = rng.choices(
            alphabet, k=num_inserted
        )
    return result


def query_corpus(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return the rows as dicts."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"create view {name} as select * from read_parquet('{Path(data_dir) / name}.parquet')"
        )
    result = connection.sql(sql)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def assert_native_plan(df: DataFrame, capsys) -> None:
    """Assert that the physical plan has no Python operators, nested loop joins or Cartesian products."""
    df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "NestedLoop", "Cartesian")
    )
