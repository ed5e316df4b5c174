"""Publish all per-conference metrics in one table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.text import is_yes
from plenaria.plans.facts import (
    repartition_by_participant,
    get_contactable_ages,
    evaluate_first_admissions,
)
from plenaria.plans.reports.figures import (
    get_busiest_coordinators,
    conference_total_cost,
)
from plenaria.schema import AS_OF
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.warehouse import open_warehouse, replace


def publish_conference_report(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write every conference's metrics to the ``conference_report`` table and return it.

    Columns: ``conference_id, n_sessions, n_participants, n_flagged, total_cost, top_coordinator_id, mean_age``.
    Each run overwrites the report. The previous version stays readable until the new one is committed.
    """
    warehouse = open_warehouse(spark, output, "conference_report")
    warehouse.commit(
        [
            replace(
                "conference_report",
                conference_report(open_database(spark, source), as_of),
            )
        ]
    )
    return warehouse.read("conference_report")


def conference_report(db: Database, as_of: date = AS_OF) -> DataFrame:
    """Build the report. Admissions, by far the largest table, is scanned once for all three of its metrics."""
    admissions = evaluate_first_admissions(db, flagged=is_yes("participant_flag")).join(
        db["sessions"], "session_id"
    )
    by_attendee = repartition_by_participant(db, admissions).groupBy(
        "conference_id", "participant_id"
    )
    attendees = by_attendee.agg(F.count_if("flagged").alias("flagged"))
    attendance_metrics = (
        attendees.join(get_contactable_ages(db, as_of), "participant_id", "left")
        .groupBy("conference_id")
        .agg(
            F.count("*").alias("n_participants"),
            F.sum("flagged").alias("n_flagged"),
            F.avg("age").alias("mean_age"),
        )
    )
    session_counts = (
        db["sessions"].groupBy("conference_id").agg(F.count("*").alias("n_sessions"))
    )
    top_coordinators = get_busiest_coordinators(db).select(
        "conference_id", F.col("coordinator_id").alias("top_coordinator_id")
    )

    report = conference_total_cost(db.spark, db)
    for metrics in (session_counts, attendance_metrics, top_coordinators):
        report = report.join(metrics, "conference_id", "left")
    count_columns = [
        F.zeroifnull(name).alias(name)
        for name in ("n_sessions", "n_participants", "n_flagged")
    ]
    return report.select(
        "conference_id", *count_columns, "total_cost", "top_coordinator_id", "mean_age"
    )
