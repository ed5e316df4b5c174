"""Exact distinct participant counts by city and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, first_matching_label
from plenaria.operators.frames import union_all
from plenaria.plans.facts import join_admissions_to_sessions, repartition_by_participant
from plenaria.sources.database import Source, open_database


def attendance_by_city_and_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits, conferences and distinct participants by city and year, with subtotals and a grand total.

    Columns: ``grain, city, start_year, n_visits, n_conferences, n_participants``. The grain is ``city_year``, ``city``,
    ``year`` or ``total``. Visits are additive, so they are cubed from per-conference counts. Distinct participant
    counts are not, so they are cubed per participant.
    """
    db = open_database(spark, source)
    dimensions = ["city", "start_year"]
    conferences = (
        db["conferences"]
        .join(db["venues"], "venue_id")
        .withColumn("start_year", F.year("start_date"))
    )
    sessions = db["sessions"].join(
        conferences.filter(all_not_null(*dimensions)), "conference_id"
    )
    admissions = repartition_by_participant(
        db, join_admissions_to_sessions(db, sessions)
    )
    visits = admissions.select(
        "conference_id", "participant_id", *dimensions
    ).distinct()

    audience_sizes = visits.groupBy("conference_id", *dimensions).count()
    totals = audience_sizes.cube(*dimensions).agg(
        F.sum("count").alias("n_visits"), F.count("*").alias("n_conferences")
    )
    # Unlike ``cube``, exploding the subtotal rows manually preserves the partitioning by participant.
    expanded = visits.drop("conference_id")
    for column in dimensions:
        expanded = expanded.withColumn(column, F.explode(F.array(column, F.lit(None))))
    participant_counts = (
        expanded.distinct()
        .groupBy(*dimensions)
        .agg(F.count("*").alias("n_participants"))
    )
    # An all-null row ensures that the grand total appears even if there are no visits.
    grouped = union_all(
        [totals, participant_counts, spark.range(1).drop("id")]
    ).groupBy(*dimensions)
    metrics = [
        F.zeroifnull(F.max(metric)).alias(metric)
        for metric in ("n_visits", "n_conferences", "n_participants")
    ]
    grains = {
        "city_year": all_not_null(*dimensions),
        "city": all_not_null("city"),
        "year": all_not_null("start_year"),
    }
    return grouped.agg(*metrics).select(
        first_matching_label(grains, "total").alias("grain"), "*"
    )


def returning_participant_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cohort retention: how many of each year's first-time participants return in later years.

    Columns: ``cohort_year, active_year, n_participants, share``. Both windows have one row per year in each partition,
    so they stay small.
    """
    db = open_database(spark, source)
    sessions = (
        db["sessions"]
        .select("session_id", F.year("session_date").alias("active_year"))
        .dropna()
    )
    active_years = (
        repartition_by_participant(db, join_admissions_to_sessions(db, sessions))
        .select("participant_id", "active_year")
        .distinct()
    )
    cohorts = active_years.withColumn(
        "cohort_year", F.min("active_year").over(Window.partitionBy("participant_id"))
    )
    counts = cohorts.groupBy("cohort_year", "active_year").agg(
        F.count("*").alias("n_participants")
    )
    cohort_size = F.max("n_participants").over(Window.partitionBy("cohort_year"))
    return counts.withColumn("share", F.col("n_participants") / cohort_size)
