"""Dataset registry that tracks the lineage, storage location and column roles of each version.

Each version is written to its own directory, and its entry is published only after the data has been read back. An
interrupted run therefore registers nothing, and a reused name never picks up an earlier version's files.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quotemarket.datasets.roles import Dataset, ColumnRoles
from quotemarket.operators.encoding import (
    dummy_encode,
    expand_manifest,
    feature_manifest,
    indicators,
)
from quotemarket.sources.files import write_and_reload, union_snapshots
from quotemarket.sources.generations import VersionedStore
from quotemarket.sources.storage import Storage
from quotemarket.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

# How string features are stored: unchanged, or dummy-encoded as indicator columns.
ENCODINGS = ("categorical", "dummy")


@dataclass(frozen=True)
class RegistryEntry:
    """Metadata for a registered dataset version. ``features`` is the manifest of its model features."""

    service: str
    source: str
    encoding: str
    roles: ColumnRoles
    features: Mapping[str, Mapping]
    raw_data_used: Sequence[str] = ()
    processed_data_used: Sequence[str] = ()
    is_benchmark: bool = False
    notes: Mapping[str, Any] = field(default_factory=dict)
    name: str = ""
    location: str = ""
    schema: Mapping[str, Any] = field(default_factory=dict)
    num_rows: int = 0
    size_bytes: int = 0
    created_at: str = ""


class RegistrationResult(NamedTuple):
    """A dataset's registry entry and status: 'written' if new, or 'duplicate' if already registered."""

    status: str
    entry: RegistryEntry


class FeatureMismatch(ValueError):
    """Raised when datasets cannot be merged because the ``differing`` features are missing from some of them."""

    def __init__(self, names: Sequence[str], mismatched_features: Sequence[str]):
        super().__init__(
            f"The features of {', '.join(names)} differ in {', '.join(mismatched_features)}"
        )
        self.differing = list(mismatched_features)


class Registry:
    """Registry of dataset versions under a root directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._storage = Storage(spark)
        self._states = VersionedStore(spark, f"{root}/registry")

    def entries(self) -> dict[str, RegistryEntry]:
        """Return all entries, keyed by name."""
        _, state = next(self._states.history(), (None, {"entries": []}))
        return {
            entry["name"]: RegistryEntry(
                **{**entry, "roles": ColumnRoles(**entry["roles"])}
            )
            for entry in state["entries"]
        }

    def table(self) -> DataFrame:
        """Return the entries as a DataFrame for querying with SQL."""
        schema = StructType.fromDDL(
            """name string, service string, source string, raw_data_used array<string>,
               processed_data_used array<string>, num_rows bigint, size_bytes bigint, is_benchmark boolean,
               encoding string, created_at string"""
        )
        rows = [
            [getattr(entry, name) for name in schema.names]
            for entry in self.entries().values()
        ]
        return create_small_dataframe(self._spark, rows, schema.toDDL())

    def entry(self, name: str) -> RegistryEntry:
        if (entry := self.entries().get(name)) is None:
            raise LookupError(f"No dataset is registered as {name!r}")
        return entry

    def load(self, name: str) -> Dataset:
        entry = self.entry(name)
        df = self._spark.read.schema(StructType.fromJson(entry.schema)).parquet(
            f"{self._root}/{entry.location}"
        )
        return Dataset(df, entry.roles, entry.notes)

    def next_name(self, service: str, benchmark: bool = False) -> str:
        """Return the first unused version name. Benchmark datasets, never trained on, are numbered separately."""
        existing = self.entries()
        prefix = f"{service}_benchmark" if benchmark else service
        return next(
            name
            for version in count(1)
            if (name := f"{prefix}_v{version}") not in existing
        )

    def register(
        self,
        dataset: Dataset,
        service: str,
        source: str,
        raw_data_used: Sequence[str],
        benchmark: bool = False,
        encoding: str = "categorical",
    ) -> RegistrationResult:
        """Store a dataset under the next available name, unless it is a duplicate.

        A dataset is a duplicate if an entry has the same deliveries, service, encoding, features and row count. Rows
        are counted before writing only if all the other fields match.
        """
        df, roles, manifest = _encode_dataset(dataset, encoding)
        draft = RegistryEntry(
            service,
            source,
            encoding,
            roles,
            manifest,
            sorted(set(raw_data_used)),
            is_benchmark=benchmark,
        )
        dedup_fields = ("raw_data_used", "service", "encoding", "features")
        candidates = [
            entry
            for entry in self.entries().values()
            if not entry.processed_data_used
            and all(
                getattr(entry, name) == getattr(draft, name) for name in dedup_fields
            )
        ]
        if candidates and (
            duplicate := {entry.num_rows: entry for entry in candidates}.get(df.count())
        ):
            logger.info(
                "Nothing written: the dataset is already registered as %s",
                duplicate.name,
            )
            return RegistrationResult("duplicate", duplicate)
        return RegistrationResult(
            "written", self._store(df, replace(draft, notes=dataset.notes))
        )

    def merge(self, service: str, names: Sequence[str]) -> RegistrationResult:
        """Union the named versions into a new version, unless the same set has already been merged."""
        names = sorted(set(names))
        inputs = [self.entry(name) for name in names]
        if not inputs:
            raise ValueError("Name the datasets to merge")
        locations = [input_entry.location for input_entry in inputs]
        for entry in self.entries().values():
            if entry.notes.get("merged_folders") == locations:
                return RegistrationResult("duplicate", entry)
        if mismatched_features := _find_mismatched_features(
            [input_entry.roles for input_entry in inputs]
        ):
            raise FeatureMismatch(names, mismatched_features)
        targets = list(
            dict.fromkeys(
                target for input_entry in inputs for target in input_entry.roles.targets
            )
        )
        first = inputs[0]
        draft = RegistryEntry(
            service,
            "merged",
            first.encoding,
            replace(first.roles, targets=targets),
            first.features,
        )
        draft = replace(
            draft, processed_data_used=names, notes={"merged_folders": locations}
        )
        return RegistrationResult(
            "written",
            self._store(union_snapshots(self.load(name).rows for name in names), draft),
        )

    def remove(self, name: str) -> bool:
        """Unregister a version, freeing its name, and return whether its files were also deleted.

        Files are deleted only if this instance wrote them. Files from earlier runs are left in place, because a path
        read from a stored entry is not trusted for deletion. Their directory is logged for manual cleanup.
        """
        data_dir = f"{self._root}/{self.entry(name).location}"
        self._publish(
            [entry for entry in self.entries().values() if entry.name != name]
        )
        deleted = self._storage.discard_own_folder(data_dir)
        if not deleted:
            logger.warning(
                "%s is no longer registered; its files remain in %s", name, data_dir
            )
        return deleted

    def _store(self, df: DataFrame, draft: RegistryEntry) -> RegistryEntry:
        name = self.next_name(draft.service, draft.is_benchmark)
        data_dir = self._storage.new_folder(f"{self._root}/data", name)
        observation = Observation()
        read_count = write_and_reload(
            df.observe(observation, F.count(lit(1)).alias("rows")), data_dir
        ).count()
        if read_count != observation.get["rows"]:
            raise OSError(
                f"Wrote {observation.get['rows']} rows to {data_dir} but read back {read_count}"
            )
        entry = replace(
            draft,
            name=name,
            location=data_dir.removeprefix(f"{self._root}/"),
            schema=df.schema.jsonValue(),
            num_rows=read_count,
            size_bytes=self._storage.size(data_dir),
            created_at=datetime.now(UTC).isoformat(timespec="seconds"),
        )
        self._publish([*self.entries().values(), entry])
        logger.info("Registered %s with %d rows", name, read_count)
        return entry

    def _publish(self, entries: Sequence[RegistryEntry]) -> None:
        self._states.publish_notes(entries=[asdict(entry) for entry in entries])


def _encode_dataset(
    dataset: Dataset, encoding: str
) -> tuple[DataFrame, ColumnRoles, dict[str, dict]]:
    if encoding not in ENCODINGS:
        raise ValueError(
            f"Unknown encoding {encoding!r}; expected one of {', '.join(ENCODINGS)}"
        )
    df, roles = dataset.rows, dataset.roles
    if encoding == "categorical":
        return df, roles, feature_manifest(df, roles.model)
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in roles.model
    ]
    manifest = feature_manifest(df, roles.model, string_cols)
    owners = {
        name: target for name, target in roles.owners.items() if name not in string_cols
    }
    for indicator in indicators(manifest):
        if indicator.feature in roles.owners:
            owners[indicator.stored_as] = roles.owners[indicator.feature]
    return (
        dummy_encode(df, manifest),
        replace(roles, model=expand_manifest(manifest), owners=owners),
        manifest,
    )


def _find_mismatched_features(all_roles: Sequence[ColumnRoles]) -> list[str]:
    mismatched_features: set[str] = set()
    for role in ("info", "on_top", "model"):
        column_sets = [set(getattr(roles, role)) for roles in all_roles]
        mismatched_features |= set.union(*column_sets) - set.intersection(*column_sets)
    return sorted(mismatched_features)
