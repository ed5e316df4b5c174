"""Streaming jobs over the admission feed: validated ingestion, live attendance and daily booking counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import is_true
from plenaria.operators.groups import deduplicate_stream
from plenaria.operators.joins import join_aggregate, mark_matches
from plenaria.operators.key_ranges import cluster_by_key, build_key_range_filter
from plenaria.operators.running import (
    id_bucket_levels,
    max_before,
    with_running_aggregates,
)
from plenaria.plans.facts import ADMISSION_KEY, get_conference_sessions
from plenaria.plans.writes.feeds import ADMISSION_INGEST_JOB
from plenaria.plans.writes.job import FeedJob, merge_running_totals
from plenaria.sources.database import Database, Source
from plenaria.sources.feeds import Inbox
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, Write, append
from plenaria.streaming.job import StreamJob, in_any_order, in_arrival_order

_ATTENDANCE_TABLE = "live_attendance"
_VISITS_TABLE = "live_attendance_visits"
_VISIT_KEY = ["participant_id", "conference_id"]
_DAILY_ADMISSIONS_TABLE = "daily_admissions"
_LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def stream_admission_gate(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Ingest admissions from a live feed, permanently keeping the first valid row per session and participant.

    Returns the stored table: ``session_id, participant_id, seq, participant_flag, keynote_flag``.
    """
    admissions = ADMISSION_STREAM.backfill(spark, source, output, batches).read(
        "admissions"
    )
    return admissions.select(*ADMISSION_KEY, "seq", "participant_flag", "keynote_flag")


def stream_conference_attendance(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain exact counts of distinct participants and admissions per conference, regardless of arrival order.

    Returns ``conference_id, n_participants, n_admissions``.
    """
    return ATTENDANCE_STREAM.backfill(spark, source, output, batches).read(
        _ATTENDANCE_TABLE
    )


def stream_daily_admissions(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Count bookings per conference and UTC day, updating past days no matter how late their rows arrive.

    Returns ``conference_id, booked_on, n_bookings, n_late``. A booking is late if its event time is more than 24 hours
    behind that of a booking for the same conference that arrived earlier.
    """
    return (
        DAILY_ADMISSION_STREAM.backfill(spark, source, output, batches)
        .read(_DAILY_ADMISSIONS_TABLE)
        .drop("latest_at")
    )


def _read_distinct_admissions(inboxes: Mapping[str, Inbox], _: Database) -> DataFrame:
    return deduplicate_stream(
        inboxes["admissions"].stream().select(*ADMISSION_KEY).dropna()
    )


def _update_attendance_counts(
    seats: DataFrame, db: Database, warehouse: Warehouse
) -> list[Write]:
    """Count every new admission, but count a participant only on their first admission to a conference."""
    visits = (
        seats.join(get_conference_sessions(db), "session_id")
        .groupBy(*_VISIT_KEY)
        .agg(F.count("*").alias("n_admissions"))
    )
    if _VISITS_TABLE in warehouse:
        visits = mark_matches(
            visits,
            warehouse.read(_VISITS_TABLE).filter(
                build_key_range_filter(seats, "participant_id")
            ),
            "known",
        )
    else:
        visits = visits.withColumn("known", F.lit(False))
    visits = materialize(
        visits.withColumn("n_participants", (~F.col("known")).cast("int"))
    )
    return [
        merge_running_totals(
            warehouse,
            _ATTENDANCE_TABLE,
            visits,
            ["conference_id"],
            n_participants=F.sum,
            n_admissions=F.sum,
        ),
        append(
            _VISITS_TABLE,
            cluster_by_key(visits.filter("NOT known").select(*_VISIT_KEY), _VISIT_KEY),
        ),
    ]


def _update_daily_counts(db: Database, warehouse: Warehouse) -> list[Write]:
    sessions = db["sessions"].select("session_id", "conference_id")
    bookings = materialize(
        db.once("admissions", "session_id", "admitted_at")
        .join(sessions, "session_id")
        .dropna()
    )
    with_running_max = with_running_aggregates(
        bookings,
        ["conference_id"],
        id_bucket_levels("seq"),
        newest=max_before(F.col("admitted_at")),
    )
    if _DAILY_ADMISSIONS_TABLE in warehouse:
        stored_counts = warehouse.read(_DAILY_ADMISSIONS_TABLE).filter(
            build_key_range_filter(bookings, "conference_id")
        )
        previous_max = stored_counts.groupBy("conference_id").agg(
            F.max("latest_at").alias("carried")
        )
        with_running_max = join_aggregate(
            with_running_max, previous_max, "conference_id", "left"
        )
        with_running_max = with_running_max.withColumn(
            "newest", F.greatest("newest", "carried")
        )
    increments = with_running_max.select(
        "conference_id",
        F.col("admitted_at").cast("date").alias("booked_on"),
        F.lit(1).alias("n_bookings"),
        is_true(F.col("newest") - F.col("admitted_at") > F.expr(_LATENESS_THRESHOLD))
        .cast("int")
        .alias("n_late"),
        F.col("admitted_at").alias("latest_at"),
    )
    group_key = ["conference_id", "booked_on"]
    return [
        merge_running_totals(
            warehouse,
            _DAILY_ADMISSIONS_TABLE,
            increments,
            group_key,
            n_bookings=F.sum,
            n_late=F.sum,
            latest_at=F.max,
        )
    ]


ADMISSION_STREAM = in_arrival_order(ADMISSION_INGEST_JOB)
ATTENDANCE_STREAM = StreamJob(
    _ATTENDANCE_TABLE,
    ("admissions",),
    _read_distinct_admissions,
    in_any_order(_ATTENDANCE_TABLE, _update_attendance_counts),
)
DAILY_ADMISSION_STREAM = in_arrival_order(
    FeedJob(_DAILY_ADMISSIONS_TABLE, "admissions", _update_daily_counts)
)
