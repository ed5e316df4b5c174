"""Maintain the participants table from a change stream of upserts and deletes that may arrive out of order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import is_true
from plenaria.operators.frames import union_all
from plenaria.operators.joins import join_aggregate
from plenaria.operators.key_ranges import cluster_by_key, build_key_range_filter
from plenaria.operators.updates import get_latest_per_key
from plenaria.plans.writes.job import QUARANTINE_TABLE, quarantine
from plenaria.plans.writes.participants import validate_upserts
from plenaria.schema import TABLES
from plenaria.sources.database import Database, Source
from plenaria.sources.feeds import Inbox
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, Write, remove, upsert
from plenaria.streaming.job import StreamJob, in_any_order

_JOB_NAME = "participant_changes"
_KEY_COLUMN = "participant_id"
# The last applied seq per participant, including deleted ones, so that a stale request can't undo a newer one.
_VERSIONS_TABLE = "participant_versions"


def stream_participant_upserts(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge a live feed of upserts and deletes into the participants table, and return that table.

    For each id, the valid request with the highest ``seq`` wins, regardless of arrival order. Any delete of a
    participant in the source cascades to their admissions, even if it is superseded. Each batch writes only its
    changes, and both tables are compacted once at the end.
    """
    warehouse = PARTICIPANT_STREAM.backfill(spark, source, output, batches)
    warehouse.compact("participants", "admissions")
    return warehouse.read("participants")


def _read_change_stream(inboxes: Mapping[str, Inbox], _: Database) -> DataFrame:
    return (
        inboxes["requests"]
        .stream()
        .filter("entity = 'participant' AND verb IN ('upsert', 'delete')")
    )


def _merge_changes(
    requests: DataFrame, db: Database, warehouse: Warehouse
) -> list[Write]:
    upserts = validate_upserts(db.with_tables(requests=requests))
    deletes = (
        requests.filter("verb = 'delete'")
        .select("seq", _KEY_COLUMN, F.lit("deleted").alias("outcome"))
        .dropna()
    )
    is_valid_upsert = F.col("outcome") == "accepted"
    latest_changes = get_latest_per_key(
        union_all([upserts.filter(is_valid_upsert), deletes]), _KEY_COLUMN
    )
    rejected = upserts.filter(~is_valid_upsert).select(
        "seq", F.col("outcome").alias("reason")
    )
    if _VERSIONS_TABLE in warehouse:
        versions = (
            warehouse.read(_VERSIONS_TABLE)
            .filter(build_key_range_filter(requests, _KEY_COLUMN))
            .withColumnRenamed("seq", "decided_at")
        )
        latest_changes = latest_changes.join(versions, _KEY_COLUMN, "left").filter(
            ~is_true(F.col("decided_at") >= F.col("seq"))
        )
        quarantined = (
            warehouse.read(QUARANTINE_TABLE)
            .filter(F.col("job") == _JOB_NAME)
            .select(F.col("row_id").alias("seq"))
        )
        rejected = rejected.join(
            quarantined.filter(build_key_range_filter(requests, "seq")),
            "seq",
            "left_anti",
        )
    latest_changes = materialize(latest_changes)
    deleted_ids = materialize(
        deletes.select(_KEY_COLUMN)
        .distinct()
        .join(db["participants"], _KEY_COLUMN, "left_semi")
    )
    writes = [
        upsert(
            "participants",
            latest_changes.filter(is_valid_upsert).select(
                *TABLES["participants"].names
            ),
            [_KEY_COLUMN],
        ),
        remove(
            "participants", latest_changes.filter(~is_valid_upsert).select(_KEY_COLUMN)
        ),
        remove("admissions", deleted_ids),
        upsert(
            _VERSIONS_TABLE,
            cluster_by_key(latest_changes.select(_KEY_COLUMN, "seq"), [_KEY_COLUMN]),
            [_KEY_COLUMN],
        ),
    ]
    # Skip empty writes to existing tables, since every part counts toward the compaction threshold.
    required_writes = [
        write
        for write in writes
        if write.table not in warehouse or not write.rows.isEmpty()
    ]
    return [
        *required_writes,
        quarantine(
            _JOB_NAME, "requests", join_aggregate(requests, rejected, "seq").distinct()
        ),
    ]


PARTICIPANT_STREAM = StreamJob(
    _JOB_NAME,
    ("requests",),
    _read_change_stream,
    in_any_order(_JOB_NAME, _merge_changes),
)
