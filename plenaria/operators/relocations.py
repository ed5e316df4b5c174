"""Relocate conferences between venues in ``seq`` order, rejecting overlapping bookings at a venue.

A move frees dates at one venue and books dates at another, so moves link most venues into one connected component and
no single key partitions the work. Instead, each pass replays every conference's moves independently, using the clash
flags from the previous pass. Each venue then checks its arrivals independently, using those traces for departures.
Once no clash flag changes, the decisions match sequential processing. Each pass fixes at least the earliest wrong one.

More moves need more passes, so iteration continues while the number of wrong decisions keeps halving. Only the moves
left unresolved by long dependency chains are then folded per connected component. Skewed venues, conferences and
components are processed in slices, so each task handles a bounded number of their moves at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.operators.components import with_component
from plenaria.operators.folding import fold_groups
from plenaria.operators.frames import union_all
from plenaria.operators.intervals import DATE_COLUMNS, IntervalIndex
from plenaria.operators.joins import mark_matches
from plenaria.operators.moves import build_initial_bookings
from plenaria.operators.running import find_first_id_over_limit, iter_group_slices
from plenaria.operators.updates import get_latest_per_key, apply_partial_updates
from plenaria.session import get_max_group_rows, get_max_serial_rows
from plenaria.sources.scratch import materialize

PLACEMENT_COLUMNS = ("venue_id", *DATE_COLUMNS)

_PASSES_PER_HALVING = 16
_DECISION_SCHEMA = "seq long, conference_id long, outcome string, venue_id long, start_date date, end_date date"
_TRACE_SCHEMA = f"{_DECISION_SCHEMA}, left_venue long, wanted_venue long, wanted_start date, wanted_end date"


class Placement(NamedTuple):
    """The venue and dates of a conference."""

    venue_id: int | None
    start_date: int | None
    end_date: int | None


def evaluate_relocations_in_order(
    moves: DataFrame, conferences: DataFrame
) -> DataFrame:
    """Evaluate ``moves(seq, conference_id, venue_id, start_date, end_date, garbled, known_venue)`` in ``seq`` order.

    A null date leaves the current date unchanged. Returns ``seq, conference_id, outcome`` and the resulting placement
    for each move whose conference exists.
    """
    pending = moves.join(conferences, "conference_id", "left_semi")
    decisions = []
    limit = get_max_serial_rows(moves.sparkSession)
    while True:
        group_keys = pending.select(
            "seq",
            F.posexplode(F.array("conference_id", "venue_id")).alias("kind", "key"),
        ).dropna()
        cutoff_seq = find_first_id_over_limit(group_keys, ["kind", "key"], "seq", limit)
        if cutoff_seq is None:
            return union_all([*decisions, _resolve_moves(pending, conferences)])
        decisions.append(
            materialize(
                _resolve_moves(pending.filter(F.col("seq") < cutoff_seq), conferences)
            )
        )
        pending = pending.filter(F.col("seq") >= cutoff_seq)
        conferences = materialize(apply_relocations(conferences, decisions[-1]))


def apply_relocations(conferences: DataFrame, decisions: DataFrame) -> DataFrame:
    """Update each conference with the placement from its latest applied move."""
    applied = decisions.filter("outcome = 'applied'").select(
        "conference_id", "seq", *PLACEMENT_COLUMNS
    )
    return apply_partial_updates(
        conferences,
        get_latest_per_key(applied, "conference_id").drop("seq"),
        "conference_id",
    )


def _resolve_moves(moves: DataFrame, conferences: DataFrame) -> DataFrame:
    enriched_moves = materialize(_with_current_placement(moves, conferences))
    bookings = materialize(
        build_initial_bookings(conferences, enriched_moves, "venue_id").drop("cost")
    )
    flagged_moves = enriched_moves.withColumn("clashed", F.lit(False))
    baseline_mismatches = math.inf
    passes_since_halving = 0
    while passes_since_halving < _PASSES_PER_HALVING:
        traces = materialize(
            fold_groups(
                flagged_moves,
                ["conference_id"],
                ["seq"],
                _trace_conference_moves,
                _TRACE_SCHEMA,
            )
        )
        requested_cols = [
            "wanted_venue AS venue_id",
            "wanted_start AS start_date",
            "wanted_end AS end_date",
        ]
        arrivals = traces.filter("wanted_venue IS NOT NULL").selectExpr(
            "seq", "conference_id", "outcome", *requested_cols
        )
        departures = traces.filter("left_venue IS NOT NULL").selectExpr(
            "seq", "conference_id", "left_venue AS venue_id"
        )
        events = union_all([bookings, arrivals, departures])
        schema = "seq long, clashed boolean, misjudged boolean"
        clash_checks = materialize(
            fold_groups(events, ["venue_id"], ["seq"], _process_venue_events, schema)
        )
        if not (n_mismatches := clash_checks.filter("misjudged").count()):
            return traces.select("seq", "conference_id", "outcome", *PLACEMENT_COLUMNS)
        baseline_mismatches, passes_since_halving = (
            (n_mismatches, 1)
            if 2 * n_mismatches <= baseline_mismatches
            else (baseline_mismatches, passes_since_halving + 1)
        )
        flagged_moves = mark_matches(
            enriched_moves, clash_checks.filter("clashed").select("seq"), "clashed"
        )
    is_resolved = (
        F.col("seq") < clash_checks.filter("misjudged").agg(F.min("seq")).first()[0]
    )
    resolved = traces.filter(is_resolved).select(
        "seq", "conference_id", "outcome", *PLACEMENT_COLUMNS
    )
    return union_all(
        [
            resolved,
            *_resolve_by_component(
                moves.filter(~is_resolved), apply_relocations(conferences, resolved)
            ),
        ]
    )


def _resolve_by_component(
    moves: DataFrame, conferences: DataFrame
) -> Iterator[DataFrame]:
    edges = _with_current_placement(moves, conferences).select(
        "conference_id", F.explode(F.array("venue_id", "home")).alias("at")
    )
    # The fold keeps an interval index for every venue in its slice, so a slice must also fit in memory.
    limit = min(
        get_max_group_rows(moves.sparkSession), get_max_serial_rows(moves.sparkSession)
    )
    for batch in iter_group_slices(
        with_component(moves, "conference_id", edges, ["at"], "web"),
        ["web"],
        limit=limit,
    ):
        bookings = build_initial_bookings(conferences, batch, "venue_id").join(
            batch.select("venue_id", "web").distinct(), "venue_id"
        )
        events = union_all(
            [_with_current_placement(batch, conferences), bookings.drop("cost")]
        )
        decisions = materialize(
            fold_groups(
                events, ["web"], ["seq"], _process_component_events, _DECISION_SCHEMA
            )
        )
        conferences = materialize(apply_relocations(conferences, decisions))
        yield decisions


def _with_current_placement(moves: DataFrame, conferences: DataFrame) -> DataFrame:
    placements = conferences.select("conference_id", *PLACEMENT_COLUMNS).toDF(
        "conference_id", "home", "home_start", "home_end"
    )
    return moves.join(placements, "conference_id")


def _validate_move(move: tuple, current: Placement) -> tuple[str | None, Placement]:
    """Return the move's validation error, if any, and its requested placement. Does not check for clashes."""
    start = current.start_date if move.start_date is None else move.start_date
    end = current.end_date if move.end_date is None else move.end_date
    error = (
        "invalid"
        if move.garbled or None in (start, end)
        else None if move.known_venue else "unknown_venue"
    )
    return error, (
        Placement(None, None, None) if error else Placement(move.venue_id, start, end)
    )


class _VenueState:
    """Fold state holding one venue's bookings. Conferences that no move references have a null id."""

    def __init__(self) -> None:
        self._calendar, self._dates = IntervalIndex(), {}

    def hold(
        self, conference_id: int | None, start: int | None, end: int | None
    ) -> None:
        self._calendar.hold(start, end)
        self._dates[conference_id] = start, end

    def release(self, conference_id: int) -> tuple[int | None, int | None]:
        dates = self._dates.pop(conference_id, (None, None))
        self._calendar.release(*dates)
        return dates

    def admits(self, conference_id: int, start: int, end: int) -> bool:
        """Replace the conference's booking here with these dates unless they overlap another. Return True if booked."""
        previous_dates = self.release(conference_id)
        is_available = not self._calendar.clashes(start, end)
        self.hold(conference_id, *((start, end) if is_available else previous_dates))
        return is_available


def _trace_conference_moves(moves: Iterator[tuple]) -> Iterator[tuple]:
    placement = None
    for move in moves:
        previous = placement or Placement(move.home, move.home_start, move.home_end)
        error, requested = _validate_move(move, previous)
        outcome = error or ("venue_clash" if move.clashed else "applied")
        placement = requested if outcome == "applied" else previous
        vacated_venue_id = (
            None if placement.venue_id == previous.venue_id else previous.venue_id
        )
        yield move.seq, move.conference_id, outcome, *placement, vacated_venue_id, *requested


def _process_venue_events(events: Iterator[tuple]) -> Iterator[tuple]:
    """Replay one venue's initial bookings (null ``seq``), then its arrivals and departures (null ``outcome``)."""
    venue = _VenueState()
    for event in events:
        if event.seq is None:
            venue.hold(event.conference_id, event.start_date, event.end_date)
        elif event.outcome is None:
            venue.release(event.conference_id)
        else:
            is_booked = venue.admits(
                event.conference_id, event.start_date, event.end_date
            )
            yield event.seq, not is_booked, is_booked != (event.outcome == "applied")


def _process_component_events(events: Iterator[tuple]) -> Iterator[tuple]:
    venues, placements = defaultdict(_VenueState), {}
    for event in events:
        if event.seq is None:
            venues[event.venue_id].hold(
                event.conference_id, event.start_date, event.end_date
            )
            continue
        placement = placements.get(event.conference_id) or Placement(
            event.home, event.home_start, event.home_end
        )
        outcome, requested = _validate_move(event, placement)
        if not outcome and venues[requested.venue_id].admits(
            event.conference_id, requested.start_date, requested.end_date
        ):
            if placement.venue_id != requested.venue_id:
                venues[placement.venue_id].release(event.conference_id)
            outcome, placement = "applied", requested
            placements[event.conference_id] = placement
        yield event.seq, event.conference_id, outcome or "venue_clash", *placement
