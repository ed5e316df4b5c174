"""Audit stored rows against the business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.intervals import find_overlapping_pairs
from plenaria.operators.joins import join_aggregate
from plenaria.plans.facts import get_funder_balances, get_team_members
from plenaria.plans.integrity.keys import find_childless_rows
from plenaria.sources.database import Database, Source, open_database

MAX_TEAM_SIZE = 3


def opening_day_session_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find conferences hosted at their main venue that have multiple sessions, at least one on the first day.

    Columns: ``conference_id, n_sessions, n_opening_day``.
    """
    db = open_database(spark, source)
    join_keys = ["conference_id", "venue_id"]
    hosted_conferences = db["conferences"].join(
        db["hostings"].select(*join_keys).distinct(), join_keys
    )
    counts = (
        db["sessions"]
        .join(hosted_conferences, "conference_id")
        .groupBy("conference_id")
        .agg(
            F.count("*").alias("n_sessions"),
            F.count_if(F.col("session_date") == F.col("start_date")).alias(
                "n_opening_day"
            ),
        )
    )
    return counts.filter("n_sessions >= 2 AND n_opening_day >= 1")


def oversized_organizer_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Find committee members who organize a conference with three or more other organizers.

    Columns: ``conference_id, organizer_id, n_peers``. Peers are counted even if they are missing from ``organizers``.
    """
    db = open_database(spark, source)
    committee_members = db["organizers"].join(
        db["committees"], "committee_id", "left_semi"
    )
    violations = join_aggregate(
        get_team_members(db), find_oversized_teams(db), "conference_id"
    ).join(committee_members, "organizer_id")
    return violations.select(
        "conference_id", "organizer_id", (F.col("team_size") - 1).alias("n_peers")
    )


def participants_without_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Find participants who are not admitted to any session.

    Columns: ``participant_id, last_name, email``.
    """
    return find_childless_rows(
        open_database(spark, source), "participants", "admissions"
    ).select("participant_id", "last_name", "email")


def venue_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of conferences booked at the same venue on overlapping dates. Date ranges are inclusive.

    Columns: ``venue_id, conference_a, conference_b, overlap_start, overlap_end``.
    """
    pairs = find_overlapping_pairs(
        open_database(spark, source)["conferences"], "venue_id", "conference_id"
    )
    return pairs.select(
        "venue_id",
        F.least("earlier.conference_id", "later.conference_id").alias("conference_a"),
        F.greatest("earlier.conference_id", "later.conference_id").alias(
            "conference_b"
        ),
        F.col("later.start_date").alias("overlap_start"),
        F.least("earlier.end_date", "later.end_date").alias("overlap_end"),
    )


def funders_over_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Find funders whose total conference cost exceeds their budget.

    Columns: ``funder, budget, spent, n_conferences``.
    """
    return (
        get_funder_balances(open_database(spark, source))
        .filter("available < 0")
        .drop("available")
    )


def find_oversized_teams(db: Database) -> DataFrame:
    """Return ``conference_id, team_size`` for teams with more than :data:`MAX_TEAM_SIZE` organizers."""
    team_sizes = (
        get_team_members(db)
        .groupBy("conference_id")
        .agg(F.count("*").alias("team_size"))
    )
    return team_sizes.filter(F.col("team_size") > MAX_TEAM_SIZE)
