"""Job output storage: Parquet tables with atomic multi-table commits.

Parquet files cannot be updated in place, and a job may fail at any point. Each commit therefore writes its rows to
new subfolders and then publishes one versioned JSON manifest, which lists the subfolders of every table and
records each job's progress. Readers use the latest manifest and never see a partial commit.
Nothing is overwritten or deleted. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plenaria.operators.frames import run_concurrently, union_all
from plenaria.sources.files import Folder
from plenaria.sources.scratch import get_shared_folder

_MAX_MERGED_PARTS = 16


@dataclass(frozen=True)
class Write:
    """A write operation on a table. Build it with :func:`replace`, :func:`append`, :func:`upsert` or :func:`remove`."""

    table: str
    rows: DataFrame
    mode: str
    key: tuple[str, ...] = ()


def replace(table: str, rows: DataFrame) -> Write:
    """Overwrite the table with ``rows``."""
    return Write(table, rows, "replace")


def append(table: str, rows: DataFrame) -> Write:
    """Append ``rows`` to the table."""
    return Write(table, rows, "append")


def upsert(table: str, rows: DataFrame, key_columns: Sequence[str]) -> Write:
    """Insert ``rows``, replacing any existing rows with the same key. Only ``rows`` are written (merge-on-read)."""
    return Write(table, rows, "upsert", tuple(key_columns))


def remove(table: str, keys: DataFrame) -> Write:
    """Delete the existing rows that match a row of ``keys``. Only ``keys`` are written, as tombstones."""
    return Write(table, keys, "remove", tuple(keys.columns))


class Warehouse:
    """The tables and job progress under ``root``, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._manifest = {"version": 0, "tables": {}, "progress": {}}
        if manifest_files := self._commits.names("*.json"):
            self._manifest = json.loads(self._commits.read_text(manifest_files[-1]))

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def progress(self, job: str) -> int | None:
        """Return the last progress value committed by ``job``, usually the highest offset it has processed."""
        return self._manifest["progress"].get(job)

    def read(self, table: str) -> DataFrame:
        """Read the current rows of ``table``."""
        if table not in self:
            raise KeyError(f"{self.root} holds no table named {table}")
        metadata = self._manifest["tables"][table]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        paths = [f"{self.root}/{part['path']}" for part in metadata["parts"]]
        if len(paths) == 1 or not metadata["key"]:
            return reader.parquet(*paths)
        modes = [part["mode"] for part in metadata["parts"]]
        return _merge_parts(
            [reader.parquet(path) for path in paths], modes, metadata["key"]
        )

    def commit(
        self, writes: Sequence[Write], progress: Mapping[str, int] | None = None
    ) -> None:
        """Apply ``writes`` in order and record ``progress`` in a single atomic commit."""
        version = self.version + 1
        paths = [f"{write.table}/v{version}-{uuid4().hex[:12]}" for write in writes]
        run_concurrently(
            self.spark,
            [
                partial(write.rows.write.parquet, f"{self.root}/{path}")
                for write, path in zip(writes, paths)
            ],
        )
        tables = dict(self._manifest["tables"])
        for write, path in zip(writes, paths):
            tables[write.table] = _add_part_to_manifest(
                tables.get(write.table), write, path
            )
        manifest = {
            "version": version,
            "tables": tables,
            "progress": self._manifest["progress"] | dict(progress or {}),
        }
        self._commits.publish_text(f"{version:010d}.json", json.dumps(manifest))
        self._manifest = manifest
        self.compact(*tables, above=_MAX_MERGED_PARTS)

    def compact(self, *tables: str, above: int = 1) -> None:
        """Rewrite each of ``tables`` as a single part if reading it requires merging more than ``above`` parts."""
        metadata = self._manifest["tables"]
        tables_to_compact = [
            table
            for table in tables
            if metadata[table]["key"] and len(metadata[table]["parts"]) > above
        ]
        if tables_to_compact:
            self.commit(
                [replace(table, self.read(table)) for table in tables_to_compact]
            )


def open_warehouse(spark: SparkSession, output: str | None, job: str) -> Warehouse:
    """Open the warehouse at ``output``, or a new one for ``job`` in the shared folder if no output is given."""
    return Warehouse(spark, output or f"{get_shared_folder(spark)}/{job}-{uuid4().hex}")


def _add_part_to_manifest(metadata: dict | None, write: Write, path: str) -> dict:
    if metadata is None and write.mode == "remove":
        raise KeyError(f"cannot remove rows from {write.table}, which is not stored")
    if metadata is None or write.mode == "replace":
        metadata = {"schema": write.rows.schema.jsonValue(), "key": [], "parts": []}
    if write.key and metadata["key"] not in ([], list(write.key)):
        raise ValueError(
            f"{write.table} is merged by {metadata['key']}; compact it before using another key"
        )
    parts = [*metadata["parts"], {"path": path, "mode": write.mode}]
    return {
        "schema": metadata["schema"],
        "key": list(write.key) or metadata["key"],
        "parts": parts,
    }


def _merge_parts(
    parts: list[DataFrame], modes: list[str], key_columns: list[str]
) -> DataFrame:
    """Return the rows that have not been superseded by an upsert or delete in a later part."""
    indexed_parts = [
        part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
    ]
    added_rows = union_all(
        part for part, mode in zip(indexed_parts, modes) if mode != "remove"
    )
    superseding_parts = [
        part
        for part, mode in zip(indexed_parts[1:], modes[1:])
        if mode in ("upsert", "remove")
    ]
    if not superseding_parts:
        return added_rows.drop("_part")
    superseding_keys = union_all(superseding_parts).select(*key_columns, "_part")
    join_conditions = [
        F.col(f"added.{column}") == F.col(f"hiding.{column}") for column in key_columns
    ]
    join_conditions.append(F.col("added._part") < F.col("hiding._part"))
    return (
        added_rows.alias("added")
        .join(superseding_keys.alias("hiding"), join_conditions, "left_anti")
        .drop("_part")
    )
