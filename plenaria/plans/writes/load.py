"""Initial load of the raw tables into a database that satisfies every declared constraint."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.constraints import validate_rows, split_suspect_rows
from plenaria.operators.frames import run_concurrently
from plenaria.plans.writes.job import QUARANTINE_TABLE, quarantine
from plenaria.schema import AS_OF, FEEDS, CONSTRAINED_TABLES, TABLES, get_parent_tables
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.feeds import filter_after_offset, get_latest_offset
from plenaria.sources.footers import verify_schemas
from plenaria.sources.scratch import materialize, scratch_scope
from plenaria.sources.warehouse import Warehouse, open_warehouse, replace

_JOB_NAME = "load_database"
_MIN_WATERMARK = -(2**63)


def load_database(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Load the raw tables, enforcing their length, not-null, check, foreign key and unique constraints.

    Returns the rejected rows as ``table_name, row_id, reason``. The reason is the first match among ``too_long``,
    ``missing``, ``check``, ``orphan`` and ``duplicate``. Rejecting a parent orphans its descendants, but rejected rows
    are ignored when detecting duplicates. Booking and budget rules don't apply to a load.
    """
    warehouse = open_warehouse(spark, output, _JOB_NAME)
    load_into(open_database(spark, source), warehouse, as_of)
    return (
        warehouse.read(QUARANTINE_TABLE)
        .filter(F.col("job") == _JOB_NAME)
        .select("table_name", "row_id", "reason")
    )


def load_into(raw_db: Database, warehouse: Warehouse, as_of: date = AS_OF) -> None:
    """Load the tables that haven't been loaded yet, so that a rerun resumes an interrupted load.

    A table that another job wrote to ``warehouse`` may still contain raw rows, so its warehouse copy is validated. Tables
    whose parents are all loaded are processed concurrently and committed together. Funders have no constraints, but are
    copied if present so that the warehouse can serve as a standalone source.
    """
    tables = (
        [*CONSTRAINED_TABLES, "funders"] if "funders" in raw_db else CONSTRAINED_TABLES
    )
    verify_schemas(raw_db, [table for table in tables if table not in warehouse])
    while pending := [
        table for table in tables if warehouse.progress(load_mark(table)) is None
    ]:
        ready = [
            table
            for table in pending
            if not set(get_parent_tables(table)) & set(pending)
        ]
        with scratch_scope(raw_db.spark):
            _load_tables(raw_db.updated_from(warehouse), ready, warehouse, as_of)


def load_mark(table: str) -> str:
    """Return the progress key that marks ``table`` as loaded. For a feed, its value is the highest offset validated."""
    return f"{_JOB_NAME}.{table}"


def _load_tables(
    db: Database, tables: list[str], warehouse: Warehouse, as_of: date
) -> None:
    def validate_table(table: str) -> tuple[DataFrame, DataFrame, int | None]:
        columns = TABLES[table].names
        suspect_rows, clean_rows = split_suspect_rows(db[table], table, db, as_of)
        validated = materialize(
            validate_rows(suspect_rows, table, db, as_of=as_of).select(
                *columns, "reason"
            )
        )
        valid_rows = validated.filter("reason IS NULL").drop("reason")
        valid_rows = (
            valid_rows
            if clean_rows is None
            else valid_rows.unionByName(clean_rows.select(*columns))
        )
        watermark = get_latest_offset(validated) if table in FEEDS else None
        if table in FEEDS and clean_rows is not None:
            # Parquet statistics let this scan skip all offsets up to the last suspect row.
            latest_clean_offset = get_latest_offset(
                filter_after_offset(db[table], watermark)
            )
            watermark = (
                watermark if latest_clean_offset is None else latest_clean_offset
            )
        return valid_rows, validated.filter("reason IS NOT NULL"), watermark

    writes, watermarks = [], {}
    results = run_concurrently(
        db.spark, [partial(validate_table, table) for table in tables]
    )
    for table, (valid_rows, rejected_rows, watermark) in zip(tables, results):
        writes += [
            replace(table, valid_rows),
            quarantine(_JOB_NAME, table, rejected_rows),
        ]
        watermarks[load_mark(table)] = (
            _MIN_WATERMARK if watermark is None else watermark
        )
    warehouse.commit(writes, watermarks)
