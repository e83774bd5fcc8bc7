"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._paths_of = self._hadoop.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        if not (statuses := self._system.globStatus(self._path(pattern))):
            return []
        # Concatenate in the JVM to avoid one Py4J call per path on large listings.
        return sorted(
            self._as_sequence(self._paths_of(statuses)).mkString("\n").split("\n")
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return [path.rpartition("/")[2] for path in self.matching(f"{directory}/*")]

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_path))) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def move(self, source: str, target: str) -> None:
        self.make_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only on one the caller created during this run."""
        self._system.delete(self._path(directory), True)

    def remove_at_exit(self, directory: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._path(directory))
