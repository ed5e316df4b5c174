"""Apply individual business rules to conference insert requests in arrival order, without committing any changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, first_matching_label, is_true
from plenaria.operators.bookings import book_in_order, earn_hostings
from plenaria.operators.budgets import spend_in_order
from plenaria.operators.frames import union_all
from plenaria.operators.intervals import DATE_COLUMNS, mark_overlaps
from plenaria.operators.joins import join_aggregate
from plenaria.plans.facts import get_funder_balances, get_latest_hosted_end_dates
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.requests import parse_requests
from plenaria.sources.scratch import materialize


def gate_venue_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Reject each new conference that overlaps an existing or previously accepted booking of its venue.

    Columns: ``seq, venue_id, outcome``. The outcome is ``invalid``, ``venue_clash`` or ``accepted``. A rejected request
    reserves no dates, so given days 1-3, 3-5 and 5-7 in that order, only the second is rejected.
    """
    requests = materialize(get_requested_bookings(open_database(spark, source)))
    is_valid = all_not_null("venue_id", *DATE_COLUMNS)
    is_candidate = is_valid & ~F.col("clashes")
    results = union_all(
        [book_in_order(requests.filter(is_candidate)), requests.filter(~is_candidate)]
    )
    outcome = first_matching_label(
        {"accepted": F.col("booked"), "venue_clash": is_valid}, "invalid"
    )
    return results.select("seq", "venue_id", outcome.alias("outcome"))


def get_requested_bookings(db: Database) -> DataFrame:
    """Return each new conference's venue and dates, with a ``clashes`` flag if it overlaps an existing booking."""
    requests = parse_requests(
        db, "insert", "conference", "venue_id", *DATE_COLUMNS
    ).drop("unreadable")
    return mark_overlaps(requests, db["conferences"], "venue_id", "clashes")


def gate_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Reject each new conference that exceeds its funder's remaining budget. Funders without a budget have no limit.

    Columns: ``seq, outcome, budget_left``. The outcome is ``invalid``, ``over_budget`` or ``accepted``, and
    ``budget_left`` is the balance immediately after the request.
    """
    db = open_database(spark, source)
    requests = parse_requests(db, "insert", "conference", "funder", "cost")
    requests = materialize(
        join_aggregate(
            requests,
            get_funder_balances(db).select("funder", "available"),
            "funder",
            "left",
        )
    )
    is_valid = is_true(F.col("funder").isNotNull() & (F.col("cost") >= 0))
    needs_budget_check = is_valid & F.col("available").isNotNull()
    unchecked_requests = requests.filter(~needs_budget_check).select(
        "seq", F.when(is_valid, True).alias("accepted")
    )
    outcome = first_matching_label(
        {"accepted": F.col("accepted"), "over_budget": ~F.col("accepted")}, "invalid"
    )
    results = union_all(
        [spend_in_order(requests.filter(needs_budget_check)), unchecked_requests]
    )
    return results.select("seq", outcome.alias("outcome"), "budget_left")


def derive_hostings(spark: SparkSession, source: Source) -> DataFrame:
    """Derive a hosting for each new conference that starts after all conferences hosted at its venue have ended.

    Columns: ``seq, venue_id, previous_end``. The last is the venue's latest end date before the request, or null if it had no hostings.
    """
    db = open_database(spark, source)
    bookings = parse_requests(
        db, "insert", "conference", "venue_id", *DATE_COLUMNS
    ).dropna()
    return earn_hostings(materialize(bookings), get_latest_hosted_end_dates(db))
