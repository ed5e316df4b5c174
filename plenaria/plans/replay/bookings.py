"""Replay venue changes and conference bookings, enforcing both the venue overlap rule and the budget rule.

A venue with conferences cannot be deleted or rekeyed. Its calendar is therefore empty whenever its id is reassigned,
so calendars can be keyed by venue id. In addition to the events in :mod:`.identity`, a venue id has four more event
types: ``held`` for an existing booking, and ``insert``, ``update`` and ``cancel`` for conference requests.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.operators.folding import fold_groups
from plenaria.operators.frames import union_all
from plenaria.operators.intervals import IntervalIndex
from plenaria.operators.joins import join_aggregate
from plenaria.operators.moves import (
    TERM_COLUMNS,
    ConferenceTerms,
    build_initial_bookings,
    terms_schema,
    try_update,
)
from plenaria.operators.references import row_ref_columns
from plenaria.plans.facts import get_funder_balances
from plenaria.plans.replay.batch import Batch
from plenaria.plans.replay.identity import (
    NEVER,
    IdRegistry,
    get_deletions,
    build_identity_events,
    get_resolved_lookups,
)
from plenaria.plans.replay.layers import (
    get_deletes_and_rekeys,
    with_hold_expiry,
    build_parent_holds,
)
from plenaria.sources.requests import parse_requests
from plenaria.sources.scratch import materialize

_MAX_PASSES = 32


def decide_bookings(batch: Batch, identities: DataFrame) -> DataFrame:
    """Decide the outcomes of venue deletes and rekeys, and of conference inserts and updates.

    The work is partitioned by venue and by funder. Decisions resemble those of :func:`.identity.resolve_requests`,
    with the conference id and terms added.
    """
    decisions = _fold_until_converged(
        batch, materialize(_build_booking_events(batch, identities))
    )
    return decisions.withColumns(
        {"table_name": F.lit("venues"), "born": F.lit(None).cast("long")}
    )


def _build_booking_events(batch: Batch, identities: DataFrame) -> DataFrame:
    def with_venue_ref(df: DataFrame) -> DataFrame:
        return df.select("*", *row_ref_columns("venues")).drop("venue_id")

    db = batch.db
    deleted_conferences = get_deletions(identities, "conferences")
    requests = materialize(_get_conference_requests(batch, identities))
    holds = [
        build_parent_holds(db[child_table], "venue_id", deleted_conferences)
        for child_table in ("conferences", "hostings")
    ]
    venues = with_hold_expiry(db, "venues", on_delete=holds, on_rekey=holds)
    identity_events = build_identity_events(
        batch,
        union_all([get_deletes_and_rekeys(batch, "venues"), with_venue_ref(requests)]),
        venues,
    )
    initial_bookings = build_initial_bookings(
        db["conferences"], requests, "venue_id"
    ).withColumn("verb", F.lit("held"))
    return union_all(
        [identity_events, batch.with_group(with_venue_ref(initial_bookings))]
    ).withColumn("affordable", F.lit(None).cast("boolean"))


def _get_conference_requests(batch: Batch, identities: DataFrame) -> DataFrame:
    """Return conference inserts, updates and applied deletes with their venue, funder and ``available`` budget."""
    db = batch.db
    targets = get_resolved_lookups(identities, "conferences", "conference_id")
    updates = parse_requests(db, "update", "conference", *TERM_COLUMNS).withColumn(
        "verb", F.lit("update")
    )
    cancellations = get_deletions(identities, "conferences", "seq").withColumn(
        "verb", F.lit("cancel")
    )
    conferences = db["conferences"].select("conference_id", "venue_id", "funder")
    changes = union_all([updates.join(targets, "seq"), cancellations]).join(
        conferences, "conference_id"
    )
    inserts = (
        batch.inserts["conference"]
        .filter("fault IS NULL")
        .select("seq", "venue_id", "funder", *TERM_COLUMNS)
    )
    requests = union_all([changes, inserts.withColumn("verb", F.lit("insert"))])
    return join_aggregate(
        requests,
        get_funder_balances(db).select("funder", "available"),
        "funder",
        "left",
    )


def _fold_until_converged(batch: Batch, events: DataFrame) -> DataFrame:
    """Alternate between per-venue and per-funder folds until the decisions converge.

    A venue sees only part of a funder's spending, so it uses the ``affordable`` flags from the previous funder pass.
    Once the funder pass confirms every flag, the decisions match sequential execution. If a long dependency chain
    prevents convergence within ``_MAX_PASSES``, the batch is truncated before the first mismatch.
    """
    pass_events = events = batch.admit(events, ["group"])
    for _ in range(_MAX_PASSES):
        decisions = materialize(_fold_booking_events(batch.within(pass_events)))
        budgeted = decisions.filter("available IS NOT NULL AND charge IS NOT NULL")
        charges = budgeted.select(
            "funder", "seq", "verb", "outcome", "available", "cost", "charge"
        )
        schema = "seq long, affordable boolean, misjudged boolean"
        budget_checks = materialize(
            fold_groups(
                batch.admit(charges, ["funder"]),
                ["funder"],
                ["seq"],
                _audit_funder_charges,
                schema,
            )
        )
        if budget_checks.filter("misjudged").isEmpty():
            return decisions
        pass_events = events.drop("affordable").join(
            budget_checks.drop("misjudged"), "seq", "left"
        )
    batch.last_seq = budget_checks.filter("misjudged").agg(F.min("seq")).first()[0] - 1
    return decisions


def _fold_booking_events(events: DataFrame) -> DataFrame:
    def process_group(group: Iterator[tuple]) -> Iterator[tuple]:
        state = _BookingState()
        for event in group:
            if event.seq is None:
                state.store(event)
            else:
                outcome, terms, charge, origin = state.apply(event)
                request = (
                    event.seq,
                    event.verb,
                    event.new_id,
                    event.conference_id,
                    event.funder,
                    event.available,
                )
                yield *request, outcome, *terms, charge, origin

    request_schema = "seq long, verb string, new_id long, conference_id long, funder string, available long"
    schema = f"{request_schema}, outcome string, {terms_schema(events)}, charge long, origin long"
    return fold_groups(events, ["group"], ["seq"], process_group, schema)


class _BookingDecision(NamedTuple):
    """The result of one booking request.

    ``charge`` is what the request costs its funder, or would cost if affordable. ``origin`` is the original id of the
    venue targeted by a delete or rekey.
    """

    outcome: str
    terms: ConferenceTerms = ConferenceTerms(None, None, None)
    charge: int | None = None
    origin: int | None = None


class _BookingState:
    """Fold state for one group: its venues, their calendars and each funder's spending within the group."""

    def __init__(self) -> None:
        self._venues = IdRegistry()
        self._calendars: dict[int, IntervalIndex] = defaultdict(IntervalIndex)
        self._terms: dict[int | None, ConferenceTerms] = {}
        self._spent: Counter[str] = Counter()

    def store(self, event: tuple) -> None:
        if event.verb == "stored":
            self._venues.store(event)
        else:
            self._terms[event.conference_id] = ConferenceTerms.of(event)
            self._calendars[event.row_id].hold(event.start_date, event.end_date)

    def apply(self, event: tuple) -> _BookingDecision:
        if event.verb in ("delete", "rekey"):
            outcome, venue = self._venues.apply(event)
            return _BookingDecision(outcome, origin=venue.origin if venue else None)
        handler = {
            "insert": self._insert,
            "update": self._update,
            "cancel": self._cancel,
        }[event.verb]
        decision = handler(event, self._calendars[event.row_id])
        if decision.outcome in ("accepted", "applied"):
            self._spent[event.funder] += decision.charge
        return decision

    def _insert(self, event: tuple, calendar: IntervalIndex) -> _BookingDecision:
        terms = ConferenceTerms.of(event)
        venue = self._venues.find(event.table_name, event.row_id, event.seq)
        if venue is None:
            return _BookingDecision("invalid")
        affordable = event.affordable
        if affordable is None:
            affordable = (
                event.available is None
                or terms.cost <= event.available - self._spent[event.funder]
            )
        if calendar.clashes(*terms.dates):
            return _BookingDecision(
                "venue_clash" if affordable else "over_budget", terms, 0
            )
        if not affordable:
            return _BookingDecision("over_budget", terms, terms.cost)
        calendar.hold(*terms.dates)
        venue.hold(NEVER, NEVER)
        return _BookingDecision("accepted", terms, terms.cost)

    def _update(self, event: tuple, calendar: IntervalIndex) -> _BookingDecision:
        old_terms = self._terms[event.conference_id]
        outcome, new_terms = try_update(calendar, old_terms, event)
        self._terms[event.conference_id] = new_terms
        return _BookingDecision(outcome, new_terms, new_terms.cost - old_terms.cost)

    def _cancel(self, event: tuple, calendar: IntervalIndex) -> _BookingDecision:
        terms = self._terms.pop(event.conference_id)
        calendar.release(*terms.dates)
        return _BookingDecision("applied", charge=-terms.cost)


def _audit_funder_charges(charges: Iterator[tuple]) -> Iterator[tuple]:
    """Replay one funder's charges, yielding for each insert whether it was affordable and its outcome disagrees."""
    spent = 0
    for row in charges:
        affordable = row.verb != "insert" or row.cost <= row.available - spent
        if affordable:
            spent += row.charge
        if row.verb == "insert":
            yield row.seq, affordable, affordable == (row.outcome == "over_budget")
