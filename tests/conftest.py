import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from quotemarket.plans import all_jobs
from quotemarket.session import build_session
from quotemarket.sources.schemas import SCHEMAS
from tests.support import large_input_paths

# Non-nullable columns, and tables that can contain redelivered duplicate rows.
NON_NULL_COLUMNS = {
    "id_case",
    "request_id",
    "received_at",
    "snapshot_name",
    "run_id",
    "model_kind",
    "target_variable",
    "data_version",
    "model_config",
    "fold",
    "unique_id",
    "feed",
    "file_name",
    "line_no",
    "line_text",
    "car_trim_id",
    "car_make",
    "car_make_year",
    "current_target",
    "features",
    "feature_values",
    "factor_type",
    "merge_type",
    "insurer",
    "title",
    "param",
    "cat",
    "prob",
}
TABLES_WITH_DUPLICATES = (
    "site_offers",
    "quote_requests",
    "broker_quotes",
    "aggregator_quotes",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of test tables that are large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write shuffled copies of the smallest tables with injected nulls and NaNs, and return their directory.

    In tables that allow duplicates, one row is repeated until it makes up a third of the table.
    """
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(1)
    for name in SCHEMAS:
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"
        )
        # Duplicate rows must stay identical, so they share the same random samples.
        sample_indices = (
            np.unique(table[0], return_inverse=True)[1]
            if name in TABLES_WITH_DUPLICATES
            else np.arange(len(table))
        )
        for column_index, field in enumerate(table.schema):
            if field.name in NON_NULL_COLUMNS or (name, field.name) == (
                "postal_areas",
                "postal_code",
            ):
                continue
            values = pc.if_else(
                rng.random(len(table))[sample_indices] < 0.03, None, table[field.name]
            )
            if field.name.endswith(("_price", "prediction")):
                values = pc.if_else(
                    rng.random(len(table))[sample_indices] < 0.02, float("nan"), values
                )
            table = table.set_column(column_index, field, values)
        row_indices = np.arange(len(table))
        if name in TABLES_WITH_DUPLICATES:
            row_indices = np.append(row_indices, np.full(len(table) // 2, 7))
        pq.write_table(
            table.take(rng.permutation(row_indices)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_input_paths(spark):
        yield


class Run(NamedTuple):
    """The result rows and output directory of a job run."""

    rows: pa.Table
    folder: Path


@pytest.fixture(scope="module")
def runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> dict:
    """Run the jobs named in the ``job`` markers of the module's selected tests, and return futures by test node ID.

    Jobs run concurrently because they spend most of their time waiting when the tables are small.
    """

    def run_job(job: Callable, input_dir: str, output_dir: Path, options: dict) -> Run:
        output_kwargs = (
            {"output_dir": str(output_dir)}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        return Run(
            job(spark, input_dir, **output_kwargs, **options).toArrow(), output_dir
        )

    jobs, futures = all_jobs(), {}
    with ThreadPoolExecutor(4) as pool:
        for test in request.session.items:
            if test.module is request.module and (
                marker := test.get_closest_marker("job")
            ):
                job_name, input_fixture = marker.args
                job_dirs = request.getfixturevalue(
                    input_fixture
                ), tmp_path_factory.mktemp(job_name)
                futures[test.nodeid] = pool.submit(
                    run_job, jobs[job_name], *job_dirs, marker.kwargs
                )
    return futures


@pytest.fixture
def run(request: pytest.FixtureRequest, runs: dict) -> Run:
    return runs[request.node.nodeid].result()
