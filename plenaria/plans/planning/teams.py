"""Conference staffing and organizer workload reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.intervals import compute_occupancy_segments
from plenaria.plans.facts import get_team_members
from plenaria.sources.database import Source, open_database


def organizer_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each organizer's peak number of concurrent conferences.

    Columns: ``organizer_id, n_conferences, peak, peak_date, busy_days``. ``peak_date`` is the first day of the peak.
    Conferences with missing or reversed dates are ignored.
    """
    db = open_database(spark, source)
    segments = compute_occupancy_segments(
        get_team_members(db).join(db["conferences"], "conference_id"), "organizer_id"
    ).filter("load > 0")
    load_stats = segments.groupBy("organizer_id").agg(
        F.sum("arrivals").alias("n_conferences"),
        F.max("load").alias("peak"),
        F.min_by("first_day", F.struct(-F.col("load"), "first_day")).alias("peak_date"),
        F.sum(F.datediff("next_day", "first_day")).alias("busy_days"),
    )
    return (
        db["organizers"]
        .select("organizer_id")
        .join(load_stats, "organizer_id", "left")
        .fillna(0)
    )


def committee_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each conference's team has members from both a scientific and a local committee.

    Columns: ``conference_id, n_organizers, n_committees, n_scientific, n_local, has_both``.
    """
    db = open_database(spark, source)
    committees = db["committees"].withColumn("stored_committee", F.col("committee_id"))
    organizers = db["organizers"].join(committees, "committee_id", "left")
    counts = (
        get_team_members(db)
        .join(organizers, "organizer_id")
        .groupBy("conference_id")
        .agg(
            F.count("*").alias("n_organizers"),
            F.count_distinct("stored_committee").alias("n_committees"),
            F.count_if(F.col("committee_type") == "sc").alias("n_scientific"),
            F.count_if(F.col("committee_type") == "lo").alias("n_local"),
        )
    )
    coverage = (
        db["conferences"]
        .select("conference_id")
        .join(counts, "conference_id", "left")
        .fillna(0)
    )
    return coverage.withColumn("has_both", F.expr("n_scientific > 0 AND n_local > 0"))
