"""Listing queries for conferences, sessions and venues."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import first_matching_label, is_true
from plenaria.functions.text import is_yes
from plenaria.operators.intervals import find_overlapping_pairs, is_valid_interval
from plenaria.operators.joins import join_aggregate
from plenaria.plans.facts import get_hosted_conferences
from plenaria.schema import AS_OF
from plenaria.sources.database import Source, open_database


def conference_status(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return ``conference_id, status`` on ``as_of``: ``past``, ``running``, ``upcoming`` or ``undated``."""
    as_of_date = F.lit(as_of)
    status_conditions = {
        "undated": ~is_true(is_valid_interval()),
        "past": F.col("end_date") < as_of_date,
        "upcoming": F.col("start_date") > as_of_date,
    }
    conferences = open_database(spark, source)["conferences"]
    return conferences.select(
        "conference_id",
        first_matching_label(status_conditions, "running").alias("status"),
    )


def open_sponsorships(
    spark: SparkSession, source: Source, as_of: date = AS_OF, min_cost: int = 20_000
) -> DataFrame:
    """Return conferences with a sponsor other than their funder that have not ended or cost at least ``min_cost``.

    Columns: ``conference_id, sponsor, cost, end_date``.
    """
    has_separate_sponsor = F.col("sponsor") != F.col("funder")
    is_open_or_high_cost = (F.col("end_date") >= F.lit(as_of)) | (
        F.col("cost") >= min_cost
    )
    conferences = open_database(spark, source)["conferences"]
    return conferences.filter(has_separate_sponsor & is_open_or_high_cost).select(
        "conference_id", "sponsor", "cost", "end_date"
    )


def conference_backers(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``conference_id, backer``, where the backer is the sponsor, or the funder if the sponsor is null."""
    conferences = open_database(spark, source)["conferences"]
    return conferences.select(
        "conference_id", F.coalesce("sponsor", "funder").alias("backer")
    )


def daily_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``conference_id, n_days, cost_per_day`` for conferences with a valid date range."""
    n_days = F.datediff("end_date", "start_date") + 1
    conferences = open_database(spark, source)["conferences"].filter(
        is_valid_interval()
    )
    return conferences.select(
        "conference_id",
        n_days.alias("n_days"),
        (F.col("cost") / n_days).alias("cost_per_day"),
    )


def last_conferences_to_end(
    spark: SparkSession, source: Source, top_n: int = 1
) -> DataFrame:
    """Return ``conference_id, end_date`` for the ``top_n`` conferences that end last, breaking ties by lowest id."""
    end_dates = (
        open_database(spark, source)["conferences"]
        .select("conference_id", "end_date")
        .dropna()
    )
    return end_dates.orderBy(F.desc("end_date"), "conference_id").limit(top_n)


def conference_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``conference_id, street, street_number, city`` per conference, with a null address for unknown venues."""
    db = open_database(spark, source)
    with_venues = db["conferences"].join(db["venues"], "venue_id", "left")
    return with_venues.select("conference_id", "street", "street_number", "city")


def later_session_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions whose date or coordinator differs from their conference's first session (lowest id).

    Columns: ``session_id, conference_id, first_session_id``.
    """
    sessions = open_database(spark, source)["sessions"]
    first_sessions = sessions.groupBy("conference_id").agg(
        F.min("session_id").alias("first_session_id"),
        F.min_by("session_date", "session_id").alias("first_session_date"),
        F.min_by("coordinator_id", "session_id").alias("first_coordinator_id"),
    )
    differs_from_first = (
        "session_date <> first_session_date OR coordinator_id <> first_coordinator_id"
    )
    changed = join_aggregate(sessions, first_sessions, "conference_id").filter(
        differs_from_first
    )
    return changed.select("session_id", "conference_id", "first_session_id")


def keynote_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``session_id, conference_id, session_date`` for sessions with at least one keynote admission."""
    db = open_database(spark, source)
    keynote_session_ids = (
        db["admissions"].filter(is_yes("keynote_flag")).select("session_id").distinct()
    )
    sessions = db["sessions"].select("session_id", "conference_id", "session_date")
    return sessions.join(keynote_session_ids, "session_id", "left_semi")


def agenda_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``session_id, n_entries, n_priced``: agenda entry counts per session, total and with a non-null cost."""
    entries = (
        open_database(spark, source)
        .once("agenda", "session_id", "cost")
        .filter("session_id IS NOT NULL")
    )
    return entries.groupBy("session_id").agg(
        F.count("*").alias("n_entries"), F.count("cost").alias("n_priced")
    )


def abstract_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``entry_id, n_chars``: the length of each talk's abstract, for laying out the programme book."""
    return open_database(spark, source).once(
        "talks", F.length("description").alias("n_chars")
    )


def bookings_per_day(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return ``booked_on, days_ago, n_bookings``: the number of admissions booked on each UTC day."""
    bookings = open_database(spark, source).once(
        "admissions", F.col("admitted_at").cast("date").alias("booked_on")
    )
    daily_counts = (
        bookings.dropna().groupBy("booked_on").agg(F.count("*").alias("n_bookings"))
    )
    return daily_counts.select(
        "booked_on",
        F.datediff(F.lit(as_of), "booked_on").alias("days_ago"),
        "n_bookings",
    )


def venue_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``venue_id, total_cost``: the total conference base cost per main venue, or 0 with no conferences."""
    db = open_database(spark, source)
    totals = (
        db["conferences"].groupBy("venue_id").agg(F.sum("cost").alias("total_cost"))
    )
    return db["venues"].select("venue_id").join(totals, "venue_id", "left").fillna(0)


def unused_venues(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``venue_id, city`` for venues not referenced by any conference or hosting."""
    db = open_database(spark, source)
    used_venue_ids = (
        db["conferences"]
        .select("venue_id")
        .union(db["hostings"].select("venue_id"))
        .distinct()
    )
    return (
        db["venues"]
        .join(used_venue_ids, "venue_id", "left_anti")
        .select("venue_id", "city")
    )


def hosting_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``venue_id, conference_a, conference_b`` for conferences hosted at one venue on overlapping dates.

    The venue constraint only checks main venues, so it does not catch these overlaps.
    """
    hosted = get_hosted_conferences(open_database(spark, source)).distinct()
    id_columns = "earlier.conference_id", "later.conference_id"
    return find_overlapping_pairs(hosted, "venue_id", "conference_id").select(
        "venue_id",
        F.least(*id_columns).alias("conference_a"),
        F.greatest(*id_columns).alias("conference_b"),
    )
