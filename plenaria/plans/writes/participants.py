"""Jobs that update participants by id, with full-row upserts or partial updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import first_matching_label
from plenaria.operators.constraints import validate_rows
from plenaria.operators.joins import mark_matches
from plenaria.operators.updates import get_latest_per_key, upsert_rows
from plenaria.plans.writes.inserts import screened_outcome
from plenaria.plans.writes.job import log_requests, make_request_job
from plenaria.plans.writes.rows import patch_table
from plenaria.schema import PERSON_FIELDS
from plenaria.sources.database import Database, Source
from plenaria.sources.requests import parse_requests
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, Write, replace, upsert

_KEY_COLUMN = "participant_id"


def upsert_participants(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert participant records by id. The latest valid request for an id replaces its whole row, or inserts one.

    Returns the merged table with ``merge_action``: ``inserted``, ``updated`` or ``kept``.
    """
    job = make_request_job(
        "upsert_participants", _build_upsert_writes, verb="upsert", entity="participant"
    )
    warehouse = job.run(spark, source, output)
    merged = warehouse.read("participants").join(
        warehouse.read("merge_actions"), _KEY_COLUMN, "left"
    )
    return merged.fillna("kept", "merge_action")


def patch_participants(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply participant records as partial updates: non-null values overwrite the stored ones, and nulls keep them.

    Intended for producers that have only part of a row. Requests are evaluated in arrival order, and each is applied
    if the resulting row satisfies the table's constraints. Returns ``seq, participant_id, outcome``. The outcome is the
    first match among ``not_found``, ``unreadable``, ``too_long``, ``missing`` and ``applied``.
    """
    job = make_request_job(
        "patch_participants", _build_patch_writes, verb="upsert", entity="participant"
    )
    return job.run(spark, source, output).read(job.name)


def validate_upserts(db: Database) -> DataFrame:
    """Return the upsert requests as ``seq``, the participant columns and ``outcome``, which is ``accepted`` if valid."""
    validated = validate_rows(
        parse_requests(db, "upsert", "participant", _KEY_COLUMN, *PERSON_FIELDS),
        "participants",
        db,
    )
    outcome = first_matching_label(
        {"missing": F.col(_KEY_COLUMN).isNull()}, otherwise=screened_outcome()
    )
    return validated.select(
        "seq", _KEY_COLUMN, *PERSON_FIELDS, outcome.alias("outcome")
    )


def _build_upsert_writes(db: Database, _: Warehouse) -> list[Write]:
    validated = materialize(validate_upserts(db))
    latest_records = materialize(
        get_latest_per_key(
            validated.filter(F.col("outcome") == "accepted"), _KEY_COLUMN
        )
    )
    flagged_keys = mark_matches(
        latest_records.select(_KEY_COLUMN),
        db["participants"].select(_KEY_COLUMN),
        "stored",
    )
    action = first_matching_label({"updated": F.col("stored")}, "inserted")
    return [
        replace(
            "participants", upsert_rows(db["participants"], latest_records, _KEY_COLUMN)
        ),
        upsert(
            "merge_actions",
            flagged_keys.select(_KEY_COLUMN, action.alias("merge_action")),
            [_KEY_COLUMN],
        ),
        *log_requests(
            "upsert_participants", db, validated.select("seq", "outcome"), ["accepted"]
        ),
    ]


def _build_patch_writes(db: Database, _: Warehouse) -> list[Write]:
    patches = parse_requests(db, "upsert", "participant", _KEY_COLUMN, *PERSON_FIELDS)
    write, outcomes = patch_table(db, "participants", patches)
    return [write, *log_requests("patch_participants", db, outcomes, ["applied"])]
