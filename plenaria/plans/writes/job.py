"""Shared infrastructure for write jobs: watermark tracking, one commit per run, and the quarantine table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.text import columns_to_json
from plenaria.operators.joins import join_aggregate
from plenaria.operators.key_ranges import cluster_by_key, build_key_range_filter
from plenaria.operators.references import row_ref_columns
from plenaria.schema import SCHEMAS, TABLES
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.feeds import filter_after_offset, get_latest_offset
from plenaria.sources.scratch import scratch_scope
from plenaria.sources.warehouse import (
    Warehouse,
    Write,
    append,
    open_warehouse,
    replace,
    upsert,
)

QUARANTINE_TABLE = "quarantine"


@dataclass(frozen=True)
class FeedJob:
    """An incremental job that processes each row of a feed exactly once.

    Offsets are increasing, so the only progress to save is a watermark, the highest offset processed. A row at or below
    it is a redelivery. The watermark is committed together with the job's writes. ``decide`` receives the current
    database, with the feed filtered to the new rows that match the predicate ``only``, and returns those writes.
    """

    name: str
    feed: str
    decide: Callable[[Database, Warehouse], list[Write]]
    only: str = "true"

    def run(self, spark: SparkSession, source: Source, output: str | None) -> Warehouse:
        """Process the new feed rows in ``source`` and return the warehouse."""
        warehouse = open_warehouse(spark, output, self.name)
        self.advance(open_database(spark, source), warehouse)
        return warehouse

    def advance(self, db: Database, warehouse: Warehouse) -> None:
        """Process the feed rows in ``db`` above this job's watermark in a single commit."""
        watermark = warehouse.progress(self.name)
        new_rows = filter_after_offset(db[self.feed], watermark).filter(self.only)
        latest_offset = get_latest_offset(new_rows)
        if latest_offset is None and watermark is not None:
            return
        with scratch_scope(db.spark):
            writes = self.decide(
                db.updated_from(warehouse).with_tables(**{self.feed: new_rows}),
                warehouse,
            )
            seed_writes = [
                write
                for write in seed_tables(db, warehouse, writes)
                if write.table != self.feed
            ]
            warehouse.commit([*seed_writes, *writes], {self.name: latest_offset})


def make_request_job(
    name: str,
    build_writes: Callable[[Database, Warehouse], list[Write]],
    **filters: str,
) -> FeedJob:
    """Create a job over the requests that match ``filters``: a verb and, optionally, an entity."""
    return FeedJob(
        name,
        "requests",
        build_writes,
        " AND ".join(f"{column} = '{value}'" for column, value in filters.items()),
    )


def seed_tables(
    db: Database, warehouse: Warehouse, writes: Sequence[Write]
) -> list[Write]:
    """Return writes that copy in the source tables that ``writes`` partially update and the warehouse still lacks."""
    updated_tables = dict.fromkeys(
        write.table for write in writes if write.mode != "replace"
    )
    return [
        replace(table, db[table])
        for table in updated_tables
        if table in TABLES and table not in warehouse
    ]


def merge_running_totals(
    warehouse: Warehouse,
    table: str,
    increments: DataFrame,
    key_columns: Sequence[str],
    **agg_functions: Callable[[str], Column],
) -> Write:
    """Merge ``increments`` into the running totals in ``table``, using one aggregate function per column.

    Reads only the ranges of the first key column that occur in ``increments``, and upserts only the changed rows.
    """
    agg_exprs = [
        agg_fn(column).alias(column) for column, agg_fn in agg_functions.items()
    ]
    totals = increments.groupBy(*key_columns).agg(*agg_exprs)
    if table in warehouse:
        existing = (
            warehouse.read(table)
            .filter(build_key_range_filter(increments, key_columns[0]))
            .join(totals, list(key_columns), "left_semi")
        )
        totals = totals.unionByName(existing).groupBy(*key_columns).agg(*agg_exprs)
    return upsert(table, cluster_by_key(totals, key_columns), key_columns)


def quarantine(job_name: str, table: str, rejected: DataFrame) -> Write:
    """Return a write that quarantines ``rejected``, which must be distinct rows of ``table`` with a ``reason``.

    The quarantine table has the columns ``job, table_name, row_id, reason`` and ``row``, the rejected row as JSON.
    """
    row_json = columns_to_json(SCHEMAS[table].names)
    return append(
        QUARANTINE_TABLE,
        rejected.select(
            F.lit(job_name).alias("job"),
            *row_ref_columns(table),
            "reason",
            row_json.alias("row"),
        ),
    )


def log_requests(
    job_name: str,
    db: Database,
    outcomes: DataFrame,
    success_outcomes: Sequence[str],
    request_table: str = "requests",
) -> list[Write]:
    """Append ``outcomes`` to the table ``job_name``, and quarantine requests with none of the ``success_outcomes``."""
    rejection_reasons = outcomes.filter(
        ~F.col("outcome").isin(*success_outcomes)
    ).select("seq", F.col("outcome").alias("reason"))
    rejected = join_aggregate(db[request_table], rejection_reasons, "seq").distinct()
    return [append(job_name, outcomes), quarantine(job_name, request_table, rejected)]
