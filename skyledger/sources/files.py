"""Hadoop FileSystem helpers for file operations that PySpark does not expose."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """Lists, reads and creates small files under a root directory. Never overwrites or deletes."""

    def __init__(self, spark: SparkSession, root: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(root))
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(path).toString()

    def url(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._path(relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(relative_path))
        )

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of a directory, including subdirectories."""
        return self._files.getContentSummary(self._path(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, relative_path)

    def rename(self, source_path: str, target_path: str) -> None:
        """Rename a file. Raises ``FileExistsError`` if the target already exists."""
        # HDFS rejects a rename onto an existing file, but the local file system needs an explicit check.
        if self.exists(target_path) or not self._files.rename(
            self._path(source_path), self._path(target_path)
        ):
            raise FileExistsError(self.url(target_path))

    def _path(self, relative_path: str) -> JavaObject:
        return self._new_path(self.url(relative_path))
