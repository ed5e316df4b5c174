"""Validate every Parquet file of a table against the declared schema.

With an explicit schema Spark reads a missing column as nulls, and schema merging hides a column that is missing
from a single file. Each file's footer is therefore read, on the executors if there are many files. PyArrow is the
fastest way to do that, but it ignores Spark's Hadoop configuration, so files it cannot access are opened
sequentially through Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from plenaria.schema import TABLES
from plenaria.sources.database import Database

_MAX_REPORTED_MISMATCHES = 20
# Spark's own threshold for the number of paths above which file listing is distributed to the executors.
_PARALLEL_DISCOVERY_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)


class SchemaMismatch(ValueError):
    """Raised when a file is missing a declared column or stores it with a different type."""


def verify_schemas(db: Database, tables: Iterable[str]) -> None:
    """Validate all files of ``tables``, raising :class:`SchemaMismatch` with the offending table, column and file."""
    expected_types = {table: _flatten_field_types(TABLES[table]) for table in tables}
    files = [
        {"table": table, "uri": uri}
        for table in expected_types
        for uri in db[table].inputFiles()
    ]

    def check_files(file_batch: list[dict]) -> list[str]:
        return [
            mismatch
            for file in file_batch
            for mismatch in _find_schema_mismatches(
                expected_types, _read_footer_schema(file["uri"]), **file
            )
        ]

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [pa.array(check_files(batch.to_pylist()), pa.string())], names=["fault"]
            )

    if not all(
        map(_is_reachable, {file["table"]: file["uri"] for file in files}.values())
    ):
        file_schemas = (
            (db.spark.read.parquet(unquote(file["uri"])).schema, file) for file in files
        )
        mismatches = sorted(
            mismatch
            for schema, file in file_schemas
            for mismatch in _find_schema_mismatches(expected_types, schema, **file)
        )[:_MAX_REPORTED_MISMATCHES]
    elif len(files) <= int(db.spark.conf.get(_PARALLEL_DISCOVERY_THRESHOLD_KEY)):
        mismatches = sorted(check_files(files))[:_MAX_REPORTED_MISMATCHES]
    else:
        files_df = db.spark.createDataFrame(files, "table string, uri string")
        mismatches_df = files_df.mapInArrow(check_batches, "fault string")
        mismatches = [
            row.fault
            for row in mismatches_df.orderBy("fault").take(_MAX_REPORTED_MISMATCHES)
        ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def _read_footer_schema(uri: str) -> StructType:
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return from_arrow_schema(
        pq.read_schema(path, filesystem=filesystem), prefer_timestamp_ntz=True
    )


def _is_reachable(uri: str) -> bool:
    try:
        _read_footer_schema(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def _find_schema_mismatches(
    expected_types: dict[str, dict[str, str]], schema: StructType, table: str, uri: str
) -> Iterator[str]:
    actual_types = _flatten_field_types(schema)
    for column, expected_type in expected_types[table].items():
        if column not in actual_types:
            yield f"{table}.{column} is missing from {uri}"
        elif actual_types[column] != expected_type:
            yield f"{table}.{column} is {actual_types[column]}, not {expected_type}, in {uri}"


def _flatten_field_types(schema: StructType, prefix: str = "") -> dict[str, str]:
    types = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            types |= _flatten_field_types(field.dataType, f"{prefix}{field.name}.")
        else:
            types[prefix + field.name] = field.dataType.simpleString()
    return types
