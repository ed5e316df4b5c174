"""Append the valid rows of a raw feed to its warehouse table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import first_matching_label
from plenaria.operators.constraints import validate_rows
from plenaria.operators.key_ranges import cluster_by_key, build_key_range_filter
from plenaria.plans.writes.job import FeedJob, quarantine
from plenaria.plans.writes.load import load_mark
from plenaria.schema import TABLES, id_column
from plenaria.sources.database import Database, Source
from plenaria.sources.feeds import filter_after_offset
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, Write, append, replace


def ingest_admissions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the raw admission feed and store one row per session and participant.

    Returns ``seq, outcome, kept_seq``. The outcome is the first match among ``missing``, ``too_long``,
    ``unknown_session``, ``unknown_participant``, ``duplicate`` and ``accepted``. For the last two, ``kept_seq``
    identifies the stored row.
    """
    return ADMISSION_INGEST_JOB.run(spark, source, output).read(
        ADMISSION_INGEST_JOB.name
    )


def ingest_conference_links(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the valid assignment and hosting links, deduplicated by key.

    Returns ``seq, outcome``. The outcome is the first match among ``missing``, ``orphan``, ``duplicate`` and
    ``accepted``.
    """
    return _LINK_INGEST_JOB.run(spark, source, output).read(_LINK_INGEST_JOB.name)


def ingest_agenda(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the valid talks and extras.

    Returns ``entry_id, outcome``. The outcome is the first match among ``too_long``, ``missing``, ``orphan`` and
    ``accepted``.
    """
    return _AGENDA_INGEST_JOB.run(spark, source, output).read(_AGENDA_INGEST_JOB.name)


def _default_outcome_columns() -> dict[str, Column]:
    return {"outcome": F.coalesce("reason", F.lit("accepted"))}


def _admission_outcome_columns() -> dict[str, Column]:
    violations = {
        name: F.col(name)
        for name in ("missing", "too_long", "unknown_session", "unknown_participant")
    }
    outcome = first_matching_label(
        violations, otherwise=F.coalesce("reason", F.lit("accepted"))
    )
    return {
        "outcome": outcome,
        "kept_seq": F.when(outcome.isin("accepted", "duplicate"), F.col("first_id")),
    }


def get_unprocessed_rows(
    db: Database, warehouse: Warehouse, table: str, job_name: str
) -> DataFrame:
    """Return the rows of the feed ``table`` that have no outcome yet in the job's outcome table, ``job_name``.

    On the job's first run this includes all rows that another job wrote to the warehouse table, which may be a raw copy
    of the feed. A stored row takes precedence over the feed row with the same id, since a key change may have updated it.
    """
    feed_rows, id_col = db[table], id_column(table)
    if job_name in warehouse:
        already_processed = filter_after_offset(
            warehouse.read(job_name), warehouse.progress(job_name)
        )
        # Skip an empty anti join: Spark would shuffle the whole batch before finding that there is nothing to remove.
        return (
            feed_rows
            if already_processed.isEmpty()
            else feed_rows.join(already_processed, id_col, "left_anti")
        )
    if table in warehouse:
        existing = warehouse.read(table)
        return existing.unionByName(feed_rows.join(existing, id_col, "left_anti"))
    return feed_rows


def _make_ingest_job(
    table: str,
    build_outcome_columns: Callable[[], dict[str, Column]],
    cluster_columns: Sequence[str] = (),
) -> FeedJob:
    """Create the ingest job for ``table``.

    ``cluster_columns`` sets the order of the stored rows. Its first column must be part of every declared key.
    """
    job_name = f"ingest_{table}"
    columns = TABLES[table].names

    def build_writes(db: Database, warehouse: Warehouse) -> list[Write]:
        load_watermark = warehouse.progress(load_mark(table))
        is_table_validated = job_name in warehouse or load_watermark is not None
        batch = (
            db[table]
            if is_table_validated and job_name not in warehouse
            else get_unprocessed_rows(db, warehouse, table, job_name)
        )
        batch = filter_after_offset(batch, load_watermark)
        existing = None
        if is_table_validated and cluster_columns:
            existing = warehouse.read(table).filter(
                build_key_range_filter(db[table], cluster_columns[0])
            )
        outcome_columns = build_outcome_columns()
        validated = (
            validate_rows(batch, table, db, existing)
            .withColumns(outcome_columns)
            .select(*columns, *outcome_columns)
        )
        validated = materialize(
            validated.withColumn("accepted", F.col("outcome") == "accepted"),
            partition_by="accepted",
        )
        is_accepted = F.col("accepted")
        new_rows = validated.filter(is_accepted).select(*columns)
        return [
            (append if is_table_validated else replace)(
                table,
                (
                    cluster_by_key(new_rows, cluster_columns)
                    if cluster_columns
                    else new_rows
                ),
            ),
            append(job_name, validated.select(id_column(table), *outcome_columns)),
            quarantine(
                job_name,
                table,
                validated.filter(~is_accepted).withColumnRenamed("outcome", "reason"),
            ),
        ]

    return FeedJob(job_name, table, build_writes)


ADMISSION_INGEST_JOB = _make_ingest_job(
    "admissions", _admission_outcome_columns, ["participant_id", "session_id"]
)
_LINK_INGEST_JOB = _make_ingest_job(
    "conference_links", _default_outcome_columns, ["conference_id", "seq"]
)
_AGENDA_INGEST_JOB = _make_ingest_job("agenda", _default_outcome_columns)
