"""Helpers for folders and small metadata files on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the relative path exists in this folder."""
        return self._files.exists(self._hadoop_path(self.path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        entries = self._files.globStatus(self._hadoop_path(self.path, "*")) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def unused(self, name: str, extension: str = "") -> str:
        """Return the first unused name among ``name``, ``name-2``, ``name-3``, etc., with ``extension`` appended."""
        candidates = (f"{name}-{suffix}" if suffix > 1 else name for suffix in count(1))
        return next(
            stem + extension for stem in candidates if not self.has(stem + extension)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write ``content`` to a new JSON file."""
        self.write_bytes(name, json.dumps(content, indent=2, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file."""
        with self.publishing(name) as staging_path:
            stream = self._files.create(self._hadoop_path(staging_path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``name`` on success, so readers never see a partial write."""
        staging_path = f"{self.path}/_draft-{uuid4().hex}"
        yield staging_path
        if self.has(name) or not self._files.rename(
            self._hadoop_path(staging_path), self._hadoop_path(self.path, name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def make_temporary(self, name: str) -> "Folder":
        """Create a new subfolder that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._hadoop_path(self.path, name)
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return self / name

    @contextmanager
    def transient(self) -> Iterator["Folder"]:
        """Create a randomly named subfolder and delete it when the context exits."""
        name = f"transient-{uuid4().hex}"
        temp_path = self._hadoop_path(self.path, name)
        self._files.mkdirs(temp_path)
        try:
            yield self / name
        finally:
            self._files.delete(temp_path, True)
