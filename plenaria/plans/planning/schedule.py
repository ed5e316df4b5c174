"""Conference programmes and checks for scheduling errors that no declared constraint prevents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null
from plenaria.functions.parsing import read_time
from plenaria.functions.text import is_yes
from plenaria.operators.intervals import DATE_COLUMNS
from plenaria.operators.running import (
    count_before,
    id_bucket_levels,
    with_running_aggregates,
)
from plenaria.plans.facts import (
    join_admissions_to_sessions,
    repartition_by_participant,
    get_conference_sessions,
)
from plenaria.sources.database import Source, open_database

# Sentinel values that sort nulls after every valid epoch day and time of day.
_NULL_DAY_SENTINEL = 2**31
_NULL_TIME_SENTINEL = "99:99:99"


def session_programme(spark: SparkSession, source: Source) -> DataFrame:
    """Build each conference's programme, numbering sessions by date, time and id, with unknown dates and times last.

    Columns: ``session_id, conference_id, slot, chair, talk_ids, n_social, n_breaks, n_admitted``.
    """
    db = open_database(spark, source)
    sort_keys = [
        F.coalesce(F.unix_date("session_date"), F.lit(_NULL_DAY_SENTINEL)),
        F.coalesce(read_time("session_time"), F.lit(_NULL_TIME_SENTINEL)),
        *id_bucket_levels("session_id"),
    ]
    sessions = db["sessions"].filter("conference_id IS NOT NULL")
    ranked_sessions = with_running_aggregates(
        sessions, ["conference_id"], sort_keys, earlier=count_before()
    )
    chairs = db["coordinators"].select(
        "coordinator_id", F.col("last_name").alias("chair")
    )

    is_extra = F.col("kind") == "extra"
    is_social = (is_extra & is_yes("social_flag")).alias("social")
    is_break = (is_extra & is_yes("break_flag")).alias("pause")
    agenda_summary = (
        db.once("agenda", "session_id", "kind", is_social, is_break)
        .groupBy("session_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("kind") == "talk", F.col("entry_id")))
            ).alias("talk_ids"),
            F.count_if("social").alias("n_social"),
            F.count_if("pause").alias("n_breaks"),
        )
    )
    participant_counts = (
        db["admissions"]
        .groupBy("session_id")
        .agg(F.count_distinct("participant_id").alias("n_admitted"))
    )

    programme = (
        ranked_sessions.join(db["conferences"], "conference_id", "left_semi")
        .join(chairs, "coordinator_id", "left")
        .join(agenda_summary, "session_id", "left")
        .join(participant_counts, "session_id", "left")
    )
    return programme.select(
        "session_id",
        "conference_id",
        (F.col("earlier") + 1).cast("int").alias("slot"),
        "chair",
        F.coalesce("talk_ids", F.array()).alias("talk_ids"),
        *(
            F.zeroifnull(column).alias(column)
            for column in ("n_social", "n_breaks", "n_admitted")
        ),
    )


def sessions_outside_conference_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find the sessions scheduled before their conference starts or after it ends.

    Columns: ``session_id, conference_id, days_off``. ``days_off`` is negative before the start, positive after the end.
    """
    sessions = get_conference_sessions(
        open_database(spark, source), *DATE_COLUMNS
    ).filter(all_not_null(*DATE_COLUMNS))
    is_early = F.col("session_date") < F.col("start_date")
    is_late = F.col("session_date") > F.col("end_date")
    boundary_date = F.when(is_early, F.col("start_date")).otherwise(F.col("end_date"))
    days_off = F.datediff("session_date", boundary_date).alias("days_off")
    return sessions.filter(is_early | is_late).select(
        "session_id", "conference_id", days_off
    )


def coordinator_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find the coordinators scheduled to chair multiple sessions at the same date and time.

    Columns: ``coordinator_id, session_date, session_time, n_sessions, n_conferences, first_session_id``.
    """
    slot_keys = ["coordinator_id", "session_date", "session_time"]
    sessions = open_database(spark, source)["sessions"].withColumn(
        "session_time", read_time("session_time")
    )
    bookings = (
        sessions.filter(all_not_null(*slot_keys))
        .groupBy(*slot_keys)
        .agg(
            F.count("*").alias("n_sessions"),
            F.count_distinct("conference_id").alias("n_conferences"),
            F.min("session_id").alias("first_session_id"),
        )
    )
    return bookings.filter("n_sessions > 1")


def participant_day_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the participants who are admitted at two or more venues on the same day.

    Columns: ``participant_id, on_date, n_venues, n_conferences, n_sessions``. Each session has one conference and each
    conference one main venue, so the three distinct counts are aggregated in stages to avoid a 3x row expansion.
    """
    db = open_database(spark, source)
    day_keys = ["participant_id", "on_date"]
    sessions = get_conference_sessions(db, "venue_id").withColumnRenamed(
        "session_date", "on_date"
    )
    admissions = repartition_by_participant(
        db,
        join_admissions_to_sessions(
            db, sessions.filter(all_not_null("venue_id", "on_date"))
        ),
    )
    session_counts = admissions.groupBy(*day_keys, "venue_id", "conference_id").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    daily_counts = session_counts.groupBy(*day_keys).agg(
        F.count_distinct("venue_id").alias("n_venues"),
        F.count("*").alias("n_conferences"),
        F.sum("sessions").alias("n_sessions"),
    )
    return daily_counts.filter("n_venues > 1")
