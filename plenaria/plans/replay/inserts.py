"""Decide insert outcomes once ids are resolved, and derive the hosting records for new conferences."""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, first_matching_label, is_true
from plenaria.operators.folding import fold_groups
from plenaria.operators.frames import union_all
from plenaria.operators.intervals import DATE_COLUMNS, IntervalIndex
from plenaria.operators.joins import join_aggregate, mark_matches
from plenaria.plans.facts import get_hosted_conferences
from plenaria.plans.replay.batch import Batch
from plenaria.plans.replay.identity import NEVER, get_deletions, get_resolved_lookups
from plenaria.schema import RELATIONS


def decide_inserts(
    batch: Batch, identities: DataFrame, bookings: DataFrame
) -> dict[str, DataFrame]:
    """Return the insert requests with their ``outcome``, keyed by table."""
    conference_inserts = batch.inserts["conference"].join(
        bookings.select("seq", "outcome"), "seq", "left"
    )
    return {
        "venues": _decide_venue_inserts(batch, bookings),
        "participants": batch.inserts["participant"].withColumn(
            "outcome", F.coalesce("fault", F.lit("accepted"))
        ),
        "conferences": conference_inserts.fillna("invalid", "outcome"),
        "sessions": _decide_session_inserts(batch.inserts["session"], identities),
    }


def decide_hostings(
    batch: Batch, bookings: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return ``seq, conference_id, venue_id`` for the ``accepted`` conferences that get a hosting record.

    A conference qualifies if it starts after the end of every conference its venue hosts at the time of the request.
    """
    applied = bookings.filter("verb IN ('update', 'cancel') AND outcome = 'applied'")
    changes = applied.select("seq", "conference_id", "end_date")
    venues = accepted.select("venue_id").distinct()
    hosted = join_aggregate(
        get_hosted_conferences(batch.db), venues, "venue_id", "left_semi"
    ).distinct()
    flagged = mark_matches(
        hosted, changes.select("conference_id").distinct(), "changes"
    )
    grouped = flagged.groupBy(
        "venue_id",
        F.when(F.col("changes"), F.col("conference_id")).alias("conference_id"),
    )
    events = [
        grouped.agg(F.max("end_date").alias("end_date")),
        hosted.select("venue_id", "conference_id").join(changes, "conference_id"),
        accepted.select("seq", "conference_id", "venue_id", *DATE_COLUMNS),
    ]
    admitted_events = batch.admit(union_all(events), ["venue_id"])
    return fold_groups(
        admitted_events,
        ["venue_id"],
        ["seq"],
        _fold_hosting_events,
        "seq long, conference_id long, venue_id long",
    )


def _decide_venue_inserts(batch: Batch, bookings: DataFrame) -> DataFrame:
    """Accept the first valid request for each address, once any existing venue at that address has been deleted."""
    address_columns = list(RELATIONS["venues"].key)
    stored_venues = batch.db["venues"].join(
        get_deletions(bookings, "venues"), "venue_id", "left"
    )
    used_addresses = stored_venues.groupBy(*address_columns).agg(
        F.max(F.coalesce("deleted_at", F.lit(NEVER))).alias("until")
    )
    requests = join_aggregate(
        batch.inserts["venue"], used_addresses, address_columns, "left"
    )
    eligible = requests.filter(
        F.col("fault").isNull() & ~is_true(F.col("seq") < F.col("until"))
    )
    with_first_seq = join_aggregate(
        requests,
        eligible.groupBy(*address_columns).agg(F.min("seq").alias("first")),
        address_columns,
        "left",
    )
    outcome_conditions = {
        "invalid": F.col("fault").isNotNull(),
        "accepted": F.col("seq") == F.col("first"),
    }
    return with_first_seq.withColumn(
        "outcome", first_matching_label(outcome_conditions, "duplicate")
    )


def _decide_session_inserts(requests: DataFrame, identities: DataFrame) -> DataFrame:
    """Validate session inserts, replacing ``coordinator_id`` with the pre-batch id so that later rekeys cascade."""
    resolved = requests.drop("coordinator_id").join(
        get_resolved_lookups(identities, "coordinators", "coordinator_id"),
        "seq",
        "left",
    )
    resolved = resolved.join(
        get_resolved_lookups(identities, "conferences", "conference_origin"),
        "seq",
        "left",
    )
    rejection_conditions = {
        "invalid": ~all_not_null("session_date", "session_time"),
        "unknown_conference": F.col("conference_origin").isNull(),
        "unknown_coordinator": F.col("coordinator_id").isNull(),
    }
    return resolved.withColumn(
        "outcome", first_matching_label(rejection_conditions, "accepted")
    )


def _fold_hosting_events(events: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the new hosting records for one venue.

    An event with a start date is a new conference. Any other event sets a hosted conference's end date, or clears it
    if ``end_date`` is null.
    """
    end_date_index, end_dates = IntervalIndex(), {}
    for event in events:
        if event.start_date is not None:
            if end_date_index.clashes(event.start_date, inf):
                continue
            yield event.seq, event.conference_id, event.venue_id
        previous_end = end_dates.get(event.conference_id)
        end_date_index.release(previous_end, previous_end)
        end_date_index.hold(event.end_date, event.end_date)
        end_dates[event.conference_id] = event.end_date
