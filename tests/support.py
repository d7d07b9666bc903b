"""Helpers for comparing job results with DuckDB and building small test tables."""

import inspect
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemarket.operators import bounded
from quotemarket.plans import all_jobs
from quotemarket.sources.schemas import SCHEMAS
from quotemarket.sources.workspace import get_shared_folder

Record = dict[str, Any]


def query(data_dir: str, sql: str) -> list[Record]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the rows as dicts."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in SCHEMAS:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as select * from read_parquet('{files}')"
            )
    result = connection.sql(sql)
    columns = result.columns
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_order)


def _order(row: Iterable) -> list:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_float_keys,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    ]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Sequence[Record], expected: Sequence[Record]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(expected[0])
    left, right = (
        sorted((tuple(row.values()) for row in rows), key=_order)
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(left, right, strict=True)
        if not all(map(_is_close, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first, found and expected: {mismatches[0]}"


def assert_binomial_count(count: int, trials: int, probability: float) -> None:
    """Assert that `count` is within five standard deviations, plus five, of the binomial mean."""
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * max(1 - probability, 0)) + 5
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write rows as raw Parquet tables, filling missing columns with nulls."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@contextmanager
def large_input_paths(spark: SparkSession, adaptive: bool = True) -> Iterator[None]:
    """Force small inputs through the large-input code paths by disabling partition coalescing and broadcasts."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": str(adaptive),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        with patch.object(bounded, "BROADCAST_BYTES", -1):
            yield
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)


def sql_job_params() -> list:
    """Return the names of jobs that have a SQL file as pytest parameters, marked to run against `rough_dir`."""
    job_dirs = {
        name: Path(inspect.getfile(job)).parent for name, job in all_jobs().items()
    }
    job_names = (
        name
        for name, job_dir in job_dirs.items()
        if (job_dir / f"{name}.sql").is_file()
    )
    return [
        pytest.param(name, marks=pytest.mark.job(name, "rough_dir"))
        for name in sorted(job_names)
    ]


def list_checkpoint_folders(spark) -> set[Path]:
    """Return the checkpoint directories currently on disk."""
    return set(Path(get_shared_folder(spark).removeprefix("file:")).glob("*/rdd-*"))
