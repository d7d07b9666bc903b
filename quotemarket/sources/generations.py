"""Publish new versions of a stored result atomically, so readers never see missing or partially written data."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from quotemarket.sources.storage import Storage

_COMMIT_MARKER = "_published.json"


class VersionedStore:
    """Store of numbered version folders under ``root``. The latest committed version is current.

    An interrupted write leaves a folder without a commit marker, which readers skip. Old versions remain until the
    storage retention policy expires them. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._storage = Storage(spark)
        self._root = root

    def _numbers(self) -> list[int]:
        return sorted(
            (
                int(name)
                for name in self._storage.children(self._root)
                if name.isdecimal()
            ),
            reverse=True,
        )

    def _folder(self, version: int) -> str:
        return f"{self._root}/{version:06d}"

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it with ``notes`` as metadata if the block succeeds."""
        folder = self._folder(max(self._numbers(), default=0) + 1)
        yield folder
        self._storage.create_json(f"{folder}/{_COMMIT_MARKER}", notes)

    def publish_notes(self, **notes: Any) -> None:
        """Publish a metadata-only version."""
        with self.publish(**notes):
            pass

    def history(self) -> Iterator[tuple[str, dict[str, Any]]]:
        """Yield the folder and metadata of each committed version, latest first."""
        for folder in map(self._folder, self._numbers()):
            if self._storage.exists(f"{folder}/{_COMMIT_MARKER}"):
                yield folder, self._storage.read_json(f"{folder}/{_COMMIT_MARKER}")

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or None if there is none."""
        return next((folder for folder, _ in self.history()), None)
