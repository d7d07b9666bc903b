"""Ingest raw deliveries and register them as a dataset."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemarket.datasets import casco, liability
from quotemarket.datasets.registry import RegistrationResult, Registry
from quotemarket.datasets.roles import Dataset
from quotemarket.market import AS_OF
from quotemarket.sources.schemas import SCHEMAS
from quotemarket.sources.snapshots import read_deliveries
from quotemarket.sources.storage import Storage


@dataclass(frozen=True)
class Source:
    """A source's schema and the function that builds its dataset from raw data, other tables and the valuation date."""

    schema: str
    process: Callable[[DataFrame, Mapping[str, DataFrame], date], Dataset]


# Add an entry here to support a new source in ``process_deliveries``.
SOURCES = {
    "crawler": Source(SCHEMAS["crawl_quotes"], casco.crawled),
    "crawler_as_delivered": Source(SCHEMAS["crawl_quotes"], casco.as_delivered),
    "sampled_profiles": Source(SCHEMAS["crawl_quotes"], casco.sampled),
    "bought_quotes": Source(SCHEMAS["broker_quotes"], casco.bought),
    "logged_quotes": Source(SCHEMAS["broker_quotes"], casco.logged),
    "portfolio": Source(SCHEMAS["broker_quotes"], casco.portfolio),
    "site_offers": Source(SCHEMAS["site_offers"], liability.site_offers),
    "aggregator": Source(SCHEMAS["aggregator_quotes"], liability.aggregator),
    "offer_files": Source(SCHEMAS["export_lines"], liability.exported),
}


def resolve_delivery_names(
    spark: SparkSession, names: Sequence[str] | None, names_file: str | None
) -> list[str]:
    """Return the sorted, distinct names from exactly one of ``names`` or ``names_file`` (one name per line)."""
    if (names is None) == (names_file is None):
        raise ValueError("Give either a list of names or a names file")
    if names_file is not None:
        names = [
            line.strip()
            for line in Storage(spark).read_text(names_file).splitlines()
            if line.strip()
        ]
    return sorted(set(names))


def process_deliveries(
    spark: SparkSession,
    registry: Registry,
    service: str,
    source: str,
    raw_dir: str,
    tables: Mapping[str, DataFrame],
    names: Sequence[str] | None = None,
    names_file: str | None = None,
    benchmark: bool = False,
    encoding: str = "categorical",
    as_of: date = AS_OF,
    description: str | None = None,
) -> RegistrationResult:
    """Read the named deliveries from ``raw_dir``, process them as ``source`` and register the result idempotently."""
    if source not in SOURCES:
        raise ValueError(
            f"Unknown source {source!r}; expected one of {', '.join(SOURCES)}"
        )
    names = resolve_delivery_names(spark, names, names_file)
    raw_df = read_deliveries(spark, raw_dir, names, SOURCES[source].schema)
    dataset = SOURCES[source].process(raw_df, tables, as_of)
    dataset = replace(
        dataset,
        notes={**dataset.notes, "description": description, "as_of": as_of.isoformat()},
    )
    return registry.register(dataset, service, source, names, benchmark, encoding)
