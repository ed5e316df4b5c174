"""Intermediate tables stored in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plenaria.sources.files import Folder

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="plenaria-"))
    return context.getCheckpointDir()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using ``spark`` if given, to truncate their lineage.

    Unlike ``DataFrame.checkpoint``, a Parquet table supports column pruning in downstream plans and gives the
    optimizer accurate size statistics, so it is broadcast only if it really is small.

    ``partition_by`` is a low-cardinality column to partition the output by, so filters on it can prune partitions.
    """
    spark = spark or rows.sparkSession
    path = f"{_scoped_folder.get() or _create_session_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in this context on exit, instead of keeping it until the application ends."""
    folder = Folder(spark, get_shared_folder(spark)).new_temporary_folder("scratch")
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


@lru_cache(maxsize=16)
def _create_session_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).new_temporary_folder("scratch").path
