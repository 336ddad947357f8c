"""Path utilities for the cluster's configured Hadoop file system."""

from __future__ import annotations

import uuid
from functools import cached_property, lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=8)
def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


class ClusterPath:
    """A file or directory accessed with the session's Hadoop configuration and credentials.

    Supports listing, moving and small text file I/O. There is no delete operation, so data that a job
    replaces is retained.
    """

    def __init__(self, spark: SparkSession, location: str, file_system=None):
        self.spark = spark
        self._location = str(location).rstrip("/")
        self._fs = file_system or self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def _path(self):
        return _hadoop_class(self.spark, "Path")(self._location)

    def __str__(self) -> str:
        return self._location

    def __repr__(self) -> str:
        return f"ClusterPath({self._location!r})"

    def __truediv__(self, child: str) -> ClusterPath:
        return ClusterPath(self.spark, f"{self._location}/{child}", self._fs)

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified URI, including scheme and authority, for use on other nodes."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob such as ``month=*/part=*``."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def last(self, pattern: str) -> ClusterPath | None:
        """Return the last child in sort order that matches a glob, or None if nothing matches."""
        statuses = self._fs.globStatus((self / pattern)._path)
        return (
            self / statuses[len(statuses) - 1].getPath().getName() if statuses else None
        )

    def move_to(self, target: ClusterPath) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def copy_to(self, target: ClusterPath) -> None:
        """Copy a small file or directory. An existing target is never overwritten."""
        copy = _hadoop_class(self.spark, "FileUtil").copy
        copy(
            self._fs,
            self._path,
            target._fs,
            target._path,
            False,
            False,
            self._fs.getConf(),
        )

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; it must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(ClusterPath):
    """A uniquely named temporary directory, safe to delete because this instance created it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
