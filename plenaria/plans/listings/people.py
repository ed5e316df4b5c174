"""Listing queries for participants, organizers and coordinators."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.dates import age_in_years
from plenaria.functions.logic import all_not_null
from plenaria.functions.text import is_yes
from plenaria.plans.facts import get_team_members
from plenaria.schema import AS_OF
from plenaria.sources.database import Source, open_database


def name_badges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each participant's badge fields: ``badge_id, first_name, last_name, institution, role``."""
    return open_database(spark, source)["participants"].select(
        F.col("participant_id").alias("badge_id"),
        "first_name",
        "last_name",
        "institution",
        F.lit("participant").alias("role"),
    )


def reachable_only_by_post(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``participant_id, institution`` where only the email is null. Empty strings count as non-null."""
    participants = open_database(spark, source)["participants"]
    is_post_only = F.col("email").isNull() & F.col("institution").isNotNull()
    return participants.filter(is_post_only).select("participant_id", "institution")


def participant_ages(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return ``participant_id, age`` in whole years on ``as_of``. The age is null if the birth date is null."""
    participants = open_database(spark, source)["participants"]
    return participants.select(
        "participant_id", age_in_years("birth_date", as_of).alias("age")
    )


def mean_age_by_title(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return ``title, mean_age``, excluding participants with a null title or birth date."""
    participants = open_database(spark, source)["participants"].filter(
        all_not_null("title", "birth_date")
    )
    return participants.groupBy("title").agg(
        F.avg(age_in_years("birth_date", as_of)).alias("mean_age")
    )


def sessions_per_participant(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``participant_id, n_sessions``: the distinct session count for each admitted participant."""
    admissions = open_database(spark, source)["admissions"].filter(
        "participant_id IS NOT NULL"
    )
    return admissions.groupBy("participant_id").agg(
        F.count_distinct("session_id").alias("n_sessions")
    )


def admission_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``seq, is_active, is_keynote``: each admission's two flags as booleans, preserving nulls."""
    role_columns = is_yes("participant_flag").alias("is_active"), is_yes(
        "keynote_flag"
    ).alias("is_keynote")
    return open_database(spark, source).once("admissions", *role_columns)


def recognised_committees(spark: SparkSession, source: Source) -> DataFrame:
    """Return the scientific (``sc``) and local (``lo``) committees."""
    return open_database(spark, source)["committees"].filter(
        F.col("committee_type").isin("sc", "lo")
    )


def staffing_roster(spark: SparkSession, source: Source) -> DataFrame:
    """Who runs what: ``conference_id, start_date, organizer_id, last_name, committee_name``."""
    db = open_database(spark, source)
    committee_members = db["organizers"].join(db["committees"], "committee_id")
    roster = (
        get_team_members(db)
        .join(committee_members, "organizer_id")
        .join(db["conferences"], "conference_id")
    )
    return roster.select(
        "conference_id", "start_date", "organizer_id", "last_name", "committee_name"
    )


def overworked_chairs(
    spark: SparkSession, source: Source, min_sessions: int = 3
) -> DataFrame:
    """Return ``conference_id, coordinator_id, last_name, n_sessions`` for chairs of at least ``min_sessions``."""
    db = open_database(spark, source)
    by_chair = (
        db["sessions"]
        .filter("conference_id IS NOT NULL")
        .groupBy("conference_id", "coordinator_id")
    )
    overloaded = by_chair.agg(F.count("*").alias("n_sessions")).filter(
        F.col("n_sessions") >= min_sessions
    )
    with_names = overloaded.join(db["coordinators"], "coordinator_id")
    return with_names.select(
        "conference_id", "coordinator_id", "last_name", "n_sessions"
    )


def busiest_coordinators(
    spark: SparkSession, source: Source, top_n: int = 1
) -> DataFrame:
    """Return ``coordinator_id, last_name, n_sessions`` for the ``top_n`` by session count. Lower ids win ties."""
    db = open_database(spark, source)
    counts = (
        db["sessions"].groupBy("coordinator_id").agg(F.count("*").alias("n_sessions"))
    )
    with_names = counts.join(db["coordinators"], "coordinator_id").select(
        "coordinator_id", "last_name", "n_sessions"
    )
    return with_names.orderBy(F.desc("n_sessions"), "coordinator_id").limit(top_n)
