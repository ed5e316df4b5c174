"""Binary file I/O from within tasks, on any filesystem that PyArrow supports: local, HDFS, S3 or GCS."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from plenaria.sources.files import Folder


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder at ``path``, raising if it is not empty so that jobs never overwrite existing output."""
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    return folder


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file, and rename it to ``uri`` once the write completes.

    A failed task leaves only a hidden temporary file, and its retry writes the final one.
    """
    filesystem, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
