"""Helpers for writing small test databases and reading tables as Python dictionaries."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plenaria import Warehouse
from plenaria.schema import PAYLOAD_FIELDS, SCHEMAS
from plenaria.session import MAX_GROUP_ROWS_KEY, MAX_SERIAL_ROWS_KEY


def get_sample_folder(scale: str) -> Path:
    """Return the path of the sample database for a scale factor, such as ``sf0.001``."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> Path:
    """Write all thirteen tables as Parquet. Omitted tables are empty and omitted values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return folder


def read_tables(folder: Path) -> dict[str, list[dict]]:
    """Read each table as a list of dictionaries, deduplicated and sorted by its first column."""
    tables = {}
    for name, schema in SCHEMAS.items():
        rows_by_id = {
            row[schema.names[0]]: row
            for row in pq.read_table(folder / f"{name}.parquet").to_pylist()
        }
        tables[name] = [rows_by_id[row_id] for row_id in sorted(rows_by_id)]
    return tables


def read_warehouse_rows(spark: SparkSession, output: Path, table: str) -> list[dict]:
    """Collect a table from the warehouse at ``output`` as a list of dictionaries."""
    return [row.asDict() for row in Warehouse(spark, output).read(table).collect()]


def day(number: int) -> date:
    """Return the given day of March 2024. Out-of-range values roll over into earlier or later months."""
    return date(2024, 3, 1) + timedelta(days=number - 1)


def request(seq: int, verb: str, entity: str, **values) -> dict:
    """Build a request row. Non-null values named in ``PAYLOAD_FIELDS`` are stored in the payload as strings."""
    payload = {
        name: str(value)
        for name, value in values.items()
        if name in PAYLOAD_FIELDS and value is not None
    }
    ids = {name: value for name, value in values.items() if name not in PAYLOAD_FIELDS}
    return {
        "seq": seq,
        "verb": verb,
        "entity": entity,
        "payload": payload or None,
        **ids,
    }


def follow_up(seq: int, verb: str, entity: str, **values) -> dict:
    """Build a follow-up row. Values other than ``*_id`` and ``*_seq`` references go into ``fields`` as strings."""
    refs = {
        name: value for name, value in values.items() if name.endswith(("_id", "_seq"))
    }
    fields = [
        dict(name=name, value=None if value is None else str(value))
        for name, value in values.items()
    ]
    return {
        "seq": seq,
        "verb": verb,
        "entity": entity,
        "fields": [f for f in fields if f["name"] not in refs],
        **refs,
    }


def enable_production_settings(spark: SparkSession) -> SparkSession:
    """Re-enable adaptive query execution and code generation, which the tests otherwise disable for speed."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.codegen.wholeStage", "true")
    spark.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    return spark


def force_skew_handling(
    spark: SparkSession, group_rows: int = 4, serial_rows: int = 40
) -> None:
    """Lower the per-task row limits so that small tables exercise the code paths for skewed keys."""
    spark.conf.set(MAX_GROUP_ROWS_KEY, str(group_rows))
    spark.conf.set(MAX_SERIAL_ROWS_KEY, str(serial_rows))
