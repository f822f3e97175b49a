"""Path utilities for Hadoop-compatible file systems: HDFS, object stores and local disk."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, used for listings and small metadata files. Bulk data I/O goes through Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return bool(
            self._fs.globStatus((Location(self.spark, escaped_path) / pattern)._path)
        )

    def touch(self) -> None:
        self._fs.create(self._path).close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on ``close`` or at application exit."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self._fs, self._path = self.location._fs, self.location._path
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def close(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
