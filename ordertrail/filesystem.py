"""Directory listing and small-file I/O through Spark's Hadoop FileSystem API.

This module handles only paths and metadata; table data is always read and written by Spark.
"""

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system, such as local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(hadoop_path).toString()
        self._own: set[str] = set()

    def child(self, name: str) -> str:
        """Return the full path of an entry under this folder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named entry exists under this folder."""
        return self._system.exists(self._locate(name))

    def require(self) -> None:
        """Raise FileNotFoundError if this path does not exist."""
        if not self.has(""):
            raise FileNotFoundError(f"{self.path} does not exist")

    def files(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of non-hidden files matching a glob."""
        return [
            name for name, status in self._visible(pattern).items() if status.isFile()
        ]

    def subfolders(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of non-hidden folders matching a glob."""
        return [
            name
            for name, status in self._visible(pattern).items()
            if status.isDirectory()
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the relative path of the last glob match in sort order, or None."""
        statuses = self._glob(pattern)
        return self._relative(statuses[-1]) if statuses else None

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._locate(name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def create_file(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically, never overwriting an existing one."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        target_path = self._locate(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.child(name))

    def create_folder(self, name: str) -> None:
        """Create a subfolder if it does not already exist."""
        self._system.mkdirs(self._locate(name))

    def new_name(self, parent: str) -> str:
        """Generate a unique relative path under `parent` and track it for cleanup."""
        name = f"{parent}/{uuid4().hex}"
        self._own.add(name)
        return name

    def remove_own(self, but: Collection[str]) -> None:
        """Delete the paths generated by this instance's `new_name`, except those in `but`."""
        for name in self._own.difference(but):
            self._system.delete(self._locate(name), True)
            self._own.remove(name)

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.create_folder(name)
        self._system.deleteOnExit(self._locate(name))
        return self.child(name)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        temp_path = self.create_temporary_folder(prefix)
        try:
            yield temp_path
        finally:
            self._system.delete(self._new_path(temp_path), True)
            self._system.cancelDeleteOnExit(self._new_path(temp_path))

    def _locate(self, name: str):
        return self._new_path(self.child(name))

    def _glob(self, pattern: str):
        return self._system.globStatus(self._locate(pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def _visible(self, pattern: str) -> dict:
        return {
            self._relative(status): status
            for status in self._glob(pattern)
            if not status.getPath().getName().startswith(("_", "."))
        }
