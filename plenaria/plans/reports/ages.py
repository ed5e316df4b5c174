"""Mean age, in whole years, of each conference's admitted participants who have an email and a birth date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.joins import join_aggregate
from plenaria.plans.facts import get_contactable_ages, get_visits
from plenaria.schema import AS_OF
from plenaria.sources.database import Source, open_database
from plenaria.sources.requests import get_report_requests


def mean_age_all_conferences(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the mean participant age of every conference with at least one eligible participant.

    Columns: ``conference_id, n_people, mean_age``. Each participant counts once, however many sessions they attend.
    """
    db = open_database(spark, source)
    attendee_ages = get_visits(db).join(
        get_contactable_ages(db, as_of), "participant_id"
    )
    return attendee_ages.groupBy("conference_id").agg(
        F.count("*").alias("n_people"), F.avg("age").alias("mean_age")
    )


def mean_age_for_conferences(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the mean participant age for each report request, or null if its conference has no eligible participants.

    Columns: ``seq, conference_id, mean_age``. Only the requested conferences are aggregated, once each.
    """
    db = open_database(spark, source)
    requests = get_report_requests(db)
    requested_sessions = join_aggregate(
        db["sessions"],
        requests.select("conference_id").distinct(),
        "conference_id",
        "left_semi",
    )
    mean_ages = mean_age_all_conferences(
        spark, db.with_tables(sessions=requested_sessions), as_of
    )
    return join_aggregate(requests, mean_ages, "conference_id", "left").select(
        "seq", "conference_id", "mean_age"
    )
