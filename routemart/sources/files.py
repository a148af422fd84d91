"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every entry matching a glob, in sorted order."""
        return [entry.getPath().getName() for entry in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob in sorted order, or None if nothing matches."""
        entries = self._glob(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of entries matching a glob, including subdirectories."""
        summaries = (
            self._fs.getContentSummary(entry.getPath()) for entry in self._glob(pattern)
        )
        return sum(summary.getLength() for summary in summaries)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        child = self._child(name)
        if self._fs.exists(child):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a subdirectory, yield its path, and delete it when the context exits."""
        path = self.make_temporary(name)
        try:
            yield path
        finally:
            self._fs.delete(self._child(name), True)
            self._fs.cancelDeleteOnExit(self._child(name))

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []
