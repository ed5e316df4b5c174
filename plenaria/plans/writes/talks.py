"""End-to-end write path for new talks. Only accepted talks are charged to their conference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import first_matching_label, is_true
from plenaria.functions.text import unpadded_length
from plenaria.operators.charges import apply_charges_in_order
from plenaria.operators.updates import get_latest_per_key, apply_partial_updates
from plenaria.plans.writes.job import FeedJob, quarantine
from plenaria.schema import RELATIONS, TABLES
from plenaria.sources.database import Database, Source
from plenaria.sources.feeds import filter_after_offset, get_latest_offset
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, Write, append, replace

_JOB_NAME = "insert_talks"
_MAX_DESCRIPTION_LENGTH = RELATIONS["talks"].widths["description"]
_MAX_COST = 2**31 - 1


def insert_talks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate each new talk, store it and charge its conference, all in one commit. Budgets aren't rechecked.

    Returns ``entry_id, outcome, conference_id, cost_after``. The outcome is the first match among ``invalid``,
    ``unknown_session``, ``unknown_conference``, ``cost_rule`` and ``accepted``. ``conference_id`` and ``cost_after``,
    the conference's cost after the talk, are set only for the last two. The cost rule rejects a talk if its conference's
    cost is null, or would become negative or overflow a 32-bit integer. Other agenda entries are stored without
    validation. Run only one of this job and ``roll_up_talk_costs`` on a warehouse, since both charge the same talks.
    """
    return (
        FeedJob(_JOB_NAME, "agenda", _insert).run(spark, source, output).read(_JOB_NAME)
    )


def _insert(db: Database, warehouse: Warehouse) -> list[Write]:
    conferences = db["conferences"]
    prepared_talks = materialize(_prepare_talks(db))
    charges = prepared_talks.filter("fault IS NULL AND opening IS NOT NULL").selectExpr(
        "conference_id AS account",
        "entry_id AS seq",
        "coalesce(cost, 0) AS amount",
        "opening",
    )
    talks_with_totals = prepared_talks.join(
        apply_charges_in_order(charges, _MAX_COST),
        F.col("entry_id") == F.col("seq"),
        "left",
    )
    outcomes = materialize(
        talks_with_totals.select(
            "entry_id",
            F.coalesce(
                "fault",
                first_matching_label({"accepted": F.col("accepted")}, "cost_rule"),
            ).alias("outcome"),
            F.when(F.col("fault").isNull(), F.col("conference_id")).alias(
                "conference_id"
            ),
            F.col("total")
            .cast(conferences.schema["cost"].dataType)
            .alias("cost_after"),
        )
    )
    costs = outcomes.filter("outcome = 'accepted'").selectExpr(
        "conference_id", "entry_id AS seq", "cost_after AS cost"
    )
    costs = get_latest_per_key(costs, "conference_id").drop("seq")
    talks = (
        db["talks"]
        .join(outcomes.selectExpr("entry_id", "outcome AS reason"), "entry_id")
        .distinct()
    )
    accepted_talks = talks.filter("reason = 'accepted'").withColumn(
        "description", F.substring("description", 1, _MAX_DESCRIPTION_LENGTH)
    )
    return [
        _store(accepted_talks.select(*TABLES["agenda"].names), db, warehouse),
        replace(
            "conferences", apply_partial_updates(conferences, costs, "conference_id")
        ),
        append(_JOB_NAME, outcomes),
        quarantine(_JOB_NAME, "agenda", talks.filter("reason <> 'accepted'")),
    ]


def _prepare_talks(db: Database) -> DataFrame:
    """Join talks to their conferences and run the checks that don't depend on the running total.

    Returns ``entry_id, cost, conference_id``, the conference's ``opening`` cost, and ``fault``, the first failed check.
    """
    talks = db.once(
        "talks",
        "session_id",
        "cost",
        is_true(unpadded_length("description") <= _MAX_DESCRIPTION_LENGTH).alias(
            "valid"
        ),
    )
    sessions = db["sessions"].selectExpr(
        "session_id", "conference_id", "true AS has_session"
    )
    conferences = db["conferences"].selectExpr(
        "conference_id", "cost AS opening", "true AS has_conference"
    )
    violations = {
        "invalid": ~F.col("valid"),
        "unknown_session": F.col("has_session").isNull(),
        "unknown_conference": F.col("has_conference").isNull(),
    }
    enriched_talks = talks.join(sessions, "session_id", "left").join(
        conferences, "conference_id", "left"
    )
    return enriched_talks.select(
        "entry_id",
        "cost",
        "conference_id",
        "opening",
        first_matching_label(violations).alias("fault"),
    )


def _store(accepted_talks: DataFrame, db: Database, warehouse: Warehouse) -> Write:
    """Write the accepted talks and other new entries, dropping copies of this batch's talks stored by another job."""
    existing = (
        warehouse.read("agenda") if "agenda" in warehouse else accepted_talks.limit(0)
    )
    offset_past_watermark = get_latest_offset(
        filter_after_offset(existing, warehouse.progress(_JOB_NAME))
    )
    new_entries = accepted_talks.unionByName(
        filter_after_offset(db["agenda"], offset_past_watermark).filter(
            "kind <> 'talk'"
        )
    )
    if offset_past_watermark is None:
        return append("agenda", new_entries)
    return replace(
        "agenda",
        existing.join(db["talks"], "entry_id", "left_anti").unionByName(new_entries),
    )
