"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class TemporaryFolder(NamedTuple):
    """A temporary folder created by the current run. The library never deletes any other kind of folder."""

    path: str
    discard: Callable[[], None]


class Folder:
    """A folder on the Hadoop file system that its path resolves to."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same folder on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the folder doesn't exist."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._entry(pattern)) or ()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file under a staging name and rename it, so that readers never see a partial write."""
        staging_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._entry(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, which must not already exist."""
        if self._fs.exists(self._entry(name)) or not self._fs.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise FileExistsError(
                f"cannot publish {self.path}/{name}: is another job writing here?"
            )

    def new_temporary_folder(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subfolder that is deleted on application exit, unless discarded earlier."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._entry(name)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)

        def discard() -> None:
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)

        return TemporaryFolder(f"{self.path}/{name}", discard)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
