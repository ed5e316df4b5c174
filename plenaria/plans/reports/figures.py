"""Metrics for attendance, cost, coordinators and committee sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.messages import (
    ATTENDANCE_TEMPLATE,
    COMMITTEE_SIZE_TEMPLATE,
    message,
)
from plenaria.functions.text import is_yes
from plenaria.operators.groups import top_k_per_group
from plenaria.operators.spreading import repartition_by_size
from plenaria.plans.facts import (
    join_admissions_to_sessions,
    get_agenda_totals,
    repartition_by_attendee,
    evaluate_first_admissions,
    sum_per_conference,
)
from plenaria.sources.database import Database, Source, open_database


def conference_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct participants admitted to each conference, regardless of their flags.

    Columns: ``conference_id, n_participants``. The count is 0 for a conference with no admissions.
    """
    db = open_database(spark, source)
    by_conference = repartition_by_attendee(
        db, join_admissions_to_sessions(db, db["sessions"])
    ).groupBy("conference_id")
    counts = by_conference.agg(
        F.count_distinct("participant_id").alias("n_participants")
    )
    return (
        db["conferences"]
        .select("conference_id")
        .join(counts, "conference_id", "left")
        .fillna(0)
    )


def attendance_notices(spark: SparkSession, source: Source) -> DataFrame:
    """Format each conference's attendance as a notice for its organizers.

    Columns: ``conference_id, message``.
    """
    notice = message(ATTENDANCE_TEMPLATE, "conference_id", "n_participants")
    return conference_attendance(spark, source).select(
        "conference_id", notice.alias("message")
    )


def conference_total_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each conference's base cost and the cost of its social events and breaks.

    Columns: ``conference_id, total_cost, total_cost_literal``. The last uses a legacy formula that counts the
    base cost once per priced extra, and is kept for reconciling historical reports: a base of 100 with extras
    of 10 and 20 gives 130 and 230 respectively.
    """
    db = open_database(spark, source)
    costs = db["conferences"].join(
        get_agenda_totals(db, "extras"), "conference_id", "left"
    )
    return costs.select(
        "conference_id",
        (F.zeroifnull("cost") + F.zeroifnull("entry_cost")).alias("total_cost"),
        F.zeroifnull(F.col("cost") * F.col("n_priced") + F.col("entry_cost")).alias(
            "total_cost_literal"
        ),
    )


def flagged_admission_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count each conference's admissions (not distinct participants) that are flagged as active participation.

    Only the earliest admission per session and participant is used. Columns: ``conference_id, n_flagged`` for any
    spelling of yes, and ``n_flagged_literal`` for exactly ``S``.
    """
    db = open_database(spark, source)
    conditions = {
        "n_flagged": is_yes("participant_flag"),
        "n_flagged_literal": F.col("participant_flag") == "S",
    }
    counts = (
        evaluate_first_admissions(db, **conditions)
        .groupBy("session_id")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )
    return (
        db["conferences"]
        .select("conference_id")
        .join(sum_per_conference(db, counts), "conference_id", "left")
        .fillna(0)
    )


def most_active_coordinator(spark: SparkSession, source: Source) -> DataFrame:
    """Find the coordinator who chairs the most sessions of each conference, breaking ties by lowest id.

    Columns: ``conference_id``, the four coordinator columns (null if there is no coordinator) and ``n_sessions``.
    """
    db = open_database(spark, source)
    coordinators = db["coordinators"]
    top_coordinators = get_busiest_coordinators(db).join(coordinators, "coordinator_id")
    report = (
        db["conferences"]
        .select("conference_id")
        .join(top_coordinators, "conference_id", "left")
    )
    return report.select(
        "conference_id",
        *coordinators.columns,
        F.zeroifnull("n_sessions").alias("n_sessions"),
    )


def organizers_per_committee(spark: SparkSession, source: Source) -> DataFrame:
    """Count the organizers of each committee.

    Columns: ``committee_id, n_organizers, message``.
    """
    db = open_database(spark, source)
    counts = (
        db["organizers"].groupBy("committee_id").agg(F.count("*").alias("n_organizers"))
    )
    sizes = (
        db["committees"]
        .select("committee_id")
        .join(counts, "committee_id", "left")
        .fillna(0)
    )
    return sizes.withColumn(
        "message", message(COMMITTEE_SIZE_TEMPLATE, "committee_id", "n_organizers")
    )


def get_busiest_coordinators(db: Database) -> DataFrame:
    """Return ``conference_id, coordinator_id, n_sessions`` for the existing coordinator with the most sessions per conference."""
    sessions = db["sessions"]
    coordinators = repartition_by_size(
        db["coordinators"], "coordinator_id", like=sessions
    )
    chaired_sessions = repartition_by_size(
        sessions.join(coordinators, "coordinator_id", "left_semi"),
        "conference_id",
        like=sessions,
    )
    counts = chaired_sessions.groupBy("conference_id", "coordinator_id").agg(
        F.count("*").alias("n_sessions")
    )
    return top_k_per_group(
        counts, ["conference_id"], [F.desc("n_sessions"), "coordinator_id"], 1
    ).drop("place")
