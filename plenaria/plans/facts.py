"""Shared derived datasets, so that all queries count participants and costs consistently."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.functions.dates import age_in_years
from plenaria.functions.logic import all_not_null
from plenaria.operators.joins import join_aggregate
from plenaria.operators.spreading import plan_repartition, repartition_by_size
from plenaria.sources.database import Database

ADMISSION_KEY = ["session_id", "participant_id"]
PRESENCE_KEY = ["participant_id", "conference_id", "on_date"]


def get_conference_sessions(
    db: Database, *conference_columns: Column | str
) -> DataFrame:
    """Return sessions inner-joined to their conference, adding the given conference columns."""
    return db["sessions"].join(
        db["conferences"].select("conference_id", *conference_columns), "conference_id"
    )


def get_dated_sessions(db: Database) -> DataFrame:
    """Return ``session_id, conference_id, on_date`` for sessions with a date and an existing conference."""
    dated_sessions = get_conference_sessions(db).filter("session_date IS NOT NULL")
    return dated_sessions.select(
        "session_id", "conference_id", F.col("session_date").alias("on_date")
    )


def join_admissions_to_sessions(db: Database, sessions: DataFrame) -> DataFrame:
    """Join admissions with a non-null ``participant_id`` to ``sessions``, without deduplicating.

    The sessions are repartitioned based on the size of the admissions. The admissions are shuffled to match, unless
    the sessions are small enough to be broadcast.
    """
    admissions = db["admissions"].filter(F.col("participant_id").isNotNull())
    return admissions.join(
        repartition_by_size(sessions, "session_id", like=admissions), "session_id"
    )


def repartition_by_participant(db: Database, df: DataFrame) -> DataFrame:
    """Repartition ``df`` (at most one row per admission) to limit the memory used by per-participant operations."""
    return repartition_by_size(
        df,
        "participant_id",
        like=db["admissions"].filter(F.col("participant_id").isNotNull()),
    )


def repartition_by_attendee(db: Database, df: DataFrame) -> DataFrame:
    """Like :func:`repartition_by_participant`, but fall back to conference and participant if the key is skewed."""
    admissions = db["admissions"].filter(F.col("participant_id").isNotNull())
    size_proxy = admissions.withColumnRenamed("session_id", "conference_id")
    repartition_fn = plan_repartition(admissions, "participant_id") or plan_repartition(
        size_proxy, "conference_id", "participant_id"
    )
    return repartition_fn(df) if repartition_fn else df


def get_visits(db: Database) -> DataFrame:
    """Return the distinct ``conference_id, participant_id`` pairs from admissions to existing conferences."""
    admissions = repartition_by_attendee(
        db, join_admissions_to_sessions(db, get_conference_sessions(db))
    )
    return admissions.select("conference_id", "participant_id").distinct()


def get_presences(db: Database, days: DataFrame | None = None) -> DataFrame:
    """Return distinct ``participant_id, conference_id, on_date`` at existing conferences, only on ``days`` if given."""
    sessions = get_dated_sessions(db)
    if days is not None:
        sessions = join_aggregate(
            sessions, days, ["conference_id", "on_date"], "left_semi"
        )
    return (
        repartition_by_participant(db, join_admissions_to_sessions(db, sessions))
        .select(*PRESENCE_KEY)
        .distinct()
    )


def evaluate_first_admissions(db: Database, **conditions: Column) -> DataFrame:
    """Evaluate each condition on the earliest admission per session and participant, as one boolean column each.

    Comparing two minima keeps the aggregation buffer fixed-width, so Spark can use a hash aggregate and avoid a sort.
    """
    flags = [
        F.min(F.when(condition, F.col("seq"))).eqNullSafe(F.min("seq")).alias(name)
        for name, condition in conditions.items()
    ]
    admissions = repartition_by_participant(
        db, db["admissions"].filter(all_not_null(*ADMISSION_KEY))
    )
    return admissions.groupBy(*ADMISSION_KEY).agg(*flags)


def get_contactable_ages(db: Database, as_of: date) -> DataFrame:
    """Return ``participant_id, age`` for participants with an email and a birth date, the basis for mean ages."""
    contactable = db["participants"].filter(all_not_null("email", "birth_date"))
    return contactable.select(
        "participant_id", age_in_years("birth_date", as_of).alias("age")
    )


def sum_per_conference(db: Database, session_metrics: DataFrame) -> DataFrame:
    """Roll up metrics with one row per ``session_id`` into sums per ``conference_id``."""
    metric_columns = [
        column for column in session_metrics.columns if column != "session_id"
    ]
    joined = session_metrics.join(
        db["sessions"].select("session_id", "conference_id"), "session_id"
    )
    return joined.groupBy("conference_id").agg(
        *(F.sum(metric).alias(metric) for metric in metric_columns)
    )


def get_agenda_totals(db: Database, relation: str) -> DataFrame:
    """Return ``conference_id, n_entries, n_priced, entry_cost`` for each conference's ``talks`` or ``extras``."""
    totals = (
        db.once(relation, "session_id", "cost")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.count("cost").alias("n_priced"),
            F.zeroifnull(F.sum("cost")).alias("entry_cost"),
        )
    )
    return sum_per_conference(db, totals)


def get_funder_balances(db: Database) -> DataFrame:
    """Return ``funder, budget, spent, n_conferences, available`` for funders that have a budget."""
    by_funder = db["conferences"].groupBy("funder")
    spending = by_funder.agg(
        F.sum("cost").alias("spent"), F.count("*").alias("n_conferences")
    )
    balances = (
        db["funders"].filter("budget IS NOT NULL").join(spending, "funder", "left")
    )
    return balances.fillna(0, ["spent", "n_conferences"]).withColumn(
        "available", F.col("budget") - F.col("spent")
    )


def get_hosted_conferences(db: Database) -> DataFrame:
    """``venue_id, conference_id, start_date, end_date`` for each hosting link of a stored conference, repeats in."""
    dates = db["conferences"].select("conference_id", "start_date", "end_date")
    return (
        db["hostings"]
        .select("venue_id", "conference_id")
        .dropna()
        .join(dates, "conference_id")
    )


def get_latest_hosted_end_dates(db: Database) -> DataFrame:
    """Return ``venue_id, latest_end``: the latest end date among the conferences that each venue hosts."""
    return (
        get_hosted_conferences(db)
        .groupBy("venue_id")
        .agg(F.max("end_date").alias("latest_end"))
    )


def get_team_members(db: Database) -> DataFrame:
    """Return the distinct ``conference_id, organizer_id`` pairs in assignments, without checking foreign keys."""
    key_columns = ["conference_id", "organizer_id"]
    return (
        db["assignments"]
        .filter(all_not_null(*key_columns))
        .select(*key_columns)
        .distinct()
    )


def get_valid_team_members(db: Database) -> DataFrame:
    """Like :func:`get_team_members`, but only for assignments whose conference and organizer both exist."""
    members = get_team_members(db).join(db["organizers"], "organizer_id", "left_semi")
    return members.join(db["conferences"], "conference_id", "left_semi")
