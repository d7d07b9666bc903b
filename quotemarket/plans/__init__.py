"""Built-in jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The SQL files next to the jobs are independent reference implementations for DuckDB.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every subpackage's ``jobs`` module, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}.jobs")
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_text(name: str) -> str:
    """Read the DuckDB query in ``<name>.sql``, recursively replacing each ``{{other}}`` with the query it names."""
    for package_dir in resources.files(__name__).iterdir():
        if (sql_file := package_dir / f"{name}.sql").is_file():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: sql_text(match[1]),
                sql_file.read_text(encoding="utf-8"),
            )
    raise FileNotFoundError(f"{name}.sql")
