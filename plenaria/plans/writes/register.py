"""An incrementally maintained register of attendance by participant, conference and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.key_ranges import cluster_by_key, build_key_range_filter
from plenaria.plans.facts import (
    ADMISSION_KEY,
    PRESENCE_KEY,
    join_admissions_to_sessions,
)
from plenaria.plans.writes.job import FeedJob, merge_running_totals
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.feeds import split_by_offset_range, filter_after_offset
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, Write, append, open_warehouse

_REGISTER_TABLE = "presence_register"
_COUNTED_KEYS_TABLE = "presence_register_keys"


def refresh_presence_register(
    spark: SparkSession, source: Source, output: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Merge the admissions that arrived since the last run into the register, and return it.

    Columns: ``participant_id, conference_id, on_date, n_sessions, first_seq``. The backlog is split into ``num_batches``
    ascending offset ranges, each committed with its watermark, so that an interruption loses at most one batch of work.
    """
    db = open_database(spark, source)
    job = FeedJob(_REGISTER_TABLE, "admissions", _build_refresh_writes)
    warehouse = open_warehouse(spark, output, job.name)
    for batch in split_by_offset_range(
        filter_after_offset(db["admissions"], warehouse.progress(job.name)), num_batches
    ):
        job.advance(db.with_tables(admissions=batch), warehouse)
    return warehouse.read(_REGISTER_TABLE)


def _build_refresh_writes(db: Database, warehouse: Warehouse) -> list[Write]:
    """Build the register writes, deduplicating (session, participant) pairs within and across runs."""
    sessions = (
        db["sessions"]
        .select("session_id", "conference_id", F.col("session_date").alias("on_date"))
        .dropna()
    )
    new_admissions = (
        join_admissions_to_sessions(db, sessions)
        .groupBy("session_id", *PRESENCE_KEY)
        .agg(F.min("seq").alias("first_seq"))
    )
    if _COUNTED_KEYS_TABLE in warehouse:
        counted_keys = warehouse.read(_COUNTED_KEYS_TABLE).filter(
            build_key_range_filter(db["admissions"], "participant_id")
        )
        new_admissions = new_admissions.join(
            counted_keys.join(new_admissions, ADMISSION_KEY, "left_semi"),
            ADMISSION_KEY,
            "left_anti",
        )
    new_admissions = materialize(new_admissions)
    increments = new_admissions.select(
        *PRESENCE_KEY, F.lit(1).alias("n_sessions"), "first_seq"
    )
    return [
        merge_running_totals(
            warehouse,
            _REGISTER_TABLE,
            increments,
            PRESENCE_KEY,
            n_sessions=F.sum,
            first_seq=F.min,
        ),
        append(
            _COUNTED_KEYS_TABLE,
            cluster_by_key(
                new_admissions.select(*ADMISSION_KEY), ["participant_id", "session_id"]
            ),
        ),
    ]
