"""Folder operations built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

import hashlib
from contextlib import closing

from pyspark.sql import SparkSession

# Folders created by this process. These are the only ones it is allowed to delete.
_made: set[str] = set()


class Folder:
    """A folder, or a single file, on the cluster's storage."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str | None:
        """Read a small text file in this folder, or return None if it doesn't exist."""
        path = self._path_type(self._path, name)
        if not self._files.exists(path):
            return None
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(
            self._files.create(self._path_type(self._path, name), True)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._path_type(self._path, pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]


class NewFolder(Folder):
    """A folder that must not exist yet. It is registered as owned by this process, which may therefore delete it."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(self.location)
        _made.add(self.location)

    def remove(self) -> None:
        remove_if_owned(self.spark, self.location)


class TempFolder(NewFolder):
    """A temporary folder that is created immediately and deleted on process exit."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._files.cancelDeleteOnExit(self._path)


def remove_if_owned(spark: SparkSession, location: str) -> bool:
    """Delete `location` if it is a `NewFolder` of this process or a direct child of one. Return whether it was owned."""
    if is_owned := not _made.isdisjoint((location, location.rpartition("/")[0])):
        folder = Folder(spark, location)
        folder._files.delete(folder._path, True)
        _made.discard(location)
    return is_owned


def short_digest(text: str) -> str:
    """Return a short hash of `text` that is safe to use in folder and table names."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]
