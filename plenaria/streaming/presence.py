"""Answer a stream of presence requests against the stream of admissions.

A stream-stream join would pair every request with every matching admission and keep both in state indefinitely.
Instead, admissions are aggregated to the earliest booking per presence key, and only answers that can still change
are re-evaluated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, first_matching_label
from plenaria.operators.frames import union_all
from plenaria.operators.joins import join_aggregate
from plenaria.operators.key_ranges import cluster_by_key, build_key_range_filter
from plenaria.plans.facts import ADMISSION_KEY, PRESENCE_KEY, get_dated_sessions
from plenaria.sources.database import Database, Source
from plenaria.sources.feeds import Inbox
from plenaria.sources.requests import typed
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, Write, append, upsert
from plenaria.streaming.job import StreamJob, in_any_order

_ANSWERS_TABLE = "presence_answers"
_BOOKINGS_TABLE = "presence_bookings"
_REQUEST_COLUMNS = ["seq", *PRESENCE_KEY, "sent_at"]


def stream_presence_checks(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Answer each presence request as of the time it was sent, updating the answer when an admission arrives late.

    Returns ``seq, answer``: ``invalid``, ``present`` if booked by the request time, ``admitted_later`` or ``absent``.
    """
    return (
        PRESENCE_STREAM.backfill(spark, source, output, batches)
        .read(_ANSWERS_TABLE)
        .select("seq", "answer")
    )


def _read_requests_and_admissions(
    inboxes: Mapping[str, Inbox], _: Database
) -> DataFrame:
    """Union both feeds into one stream, in which only request rows have a ``seq``."""
    requests = inboxes["requests"].stream().filter("verb = 'presence'")
    admissions = inboxes["admissions"].stream().filter(all_not_null(*ADMISSION_KEY))
    return union_all(
        [
            requests.select(*map(typed, _REQUEST_COLUMNS)),
            admissions.select(*ADMISSION_KEY, "admitted_at"),
        ]
    )


def _answer_presence_requests(
    batch: DataFrame, db: Database, warehouse: Warehouse
) -> list[Write]:
    admissions = batch.select(*ADMISSION_KEY, "admitted_at").join(
        get_dated_sessions(db), "session_id"
    )
    new_bookings = materialize(
        admissions.groupBy(*PRESENCE_KEY).agg(F.min("admitted_at").alias("admitted_at"))
    )
    requests = batch.filter("seq IS NOT NULL").select(*_REQUEST_COLUMNS)
    bookings = new_bookings
    if _ANSWERS_TABLE in warehouse:
        in_key_range = build_key_range_filter(batch, "participant_id")
        provisional_answers = warehouse.read(_ANSWERS_TABLE).filter(
            in_key_range & F.col("answer").isin("absent", "admitted_later")
        )
        requests = requests.unionByName(
            provisional_answers.join(new_bookings, PRESENCE_KEY, "left_semi").select(
                *_REQUEST_COLUMNS
            )
        )
        bookings = bookings.unionByName(
            warehouse.read(_BOOKINGS_TABLE).filter(in_key_range)
        )

    matched_bookings = bookings.join(
        requests.select(*PRESENCE_KEY).distinct(), PRESENCE_KEY, "left_semi"
    )
    earliest_bookings = matched_bookings.groupBy(*PRESENCE_KEY).agg(
        F.min("admitted_at").alias("since"), F.lit(True).alias("booked")
    )
    answer_conditions = {
        "invalid": ~all_not_null(*PRESENCE_KEY),
        "present": F.col("since") <= F.col("sent_at"),
        "admitted_later": F.col("booked"),
    }
    answers = join_aggregate(
        requests.distinct(), earliest_bookings, PRESENCE_KEY, "left"
    )
    answers = answers.select(
        *_REQUEST_COLUMNS,
        first_matching_label(answer_conditions, "absent").alias("answer"),
    )
    return [
        upsert(
            _ANSWERS_TABLE, cluster_by_key(answers, ["participant_id", "seq"]), ["seq"]
        ),
        append(_BOOKINGS_TABLE, cluster_by_key(new_bookings, PRESENCE_KEY)),
    ]


PRESENCE_STREAM = StreamJob(
    _ANSWERS_TABLE,
    ("requests", "admissions"),
    _read_requests_and_admissions,
    in_any_order(_ANSWERS_TABLE, _answer_presence_requests),
)
