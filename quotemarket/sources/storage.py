"""Read and write small metadata files on Spark's configured file system (local, HDFS or an object store)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Storage:
    """Hadoop FileSystem wrapper for listing folders and reading and creating small files. Never overwrites a file."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop_conf = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._own_folders: set[str] = set()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._hadoop_conf), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for libraries unaware of Spark's default file system."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def children(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under a path."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def create_json(self, path: str, document: Any) -> None:
        """Create a JSON file by writing and renaming a hidden temporary file, so readers never see a partial write."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Generate a unique folder path under ``parent`` and track it as owned by this instance."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
        self._own_folders.add(path)
        return path

    def discard_own_folder(self, path: str) -> bool:
        """Delete a folder only if it came from this instance's ``new_folder``. Return whether it was deleted."""
        if path not in self._own_folders:
            return False
        self._own_folders.remove(path)
        fs, hadoop_path = self._resolve(path)
        return fs.delete(hadoop_path, True)
