"""Apply cost and date updates to stored conferences in arrival order, checking each for venue conflicts.

Rescheduling frees some dates and books others, so the updates at one venue must be processed sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, first_matching_label
from plenaria.operators.folding import fold_groups
from plenaria.operators.frames import union_all
from plenaria.operators.groups import split_skewed_groups
from plenaria.operators.intervals import DATE_COLUMNS, IntervalIndex, mark_overlaps
from plenaria.operators.joins import join_aggregate, mark_matches
from plenaria.operators.running import iter_group_slices
from plenaria.operators.updates import get_latest_per_key, apply_partial_updates
from plenaria.sources.scratch import materialize

TERM_COLUMNS = ("cost", *DATE_COLUMNS)


class ConferenceTerms(NamedTuple):
    """The updatable fields of a conference."""

    cost: int | None
    start_date: int | None
    end_date: int | None

    @classmethod
    def of(cls, row: tuple) -> ConferenceTerms:
        return cls(row.cost, row.start_date, row.end_date)

    @property
    def dates(self) -> tuple[int | None, int | None]:
        return self.start_date, self.end_date


def try_update(
    bookings: IntervalIndex, current: ConferenceTerms, update: tuple
) -> tuple[str, ConferenceTerms]:
    """Try to apply one update to a conference in ``bookings``. Returns the outcome and the resulting terms."""
    proposed = ConferenceTerms(
        *(
            old if new is None else new
            for old, new in zip(current, ConferenceTerms.of(update))
        )
    )
    if update.unreadable or None in proposed or proposed.cost < 0:
        return "invalid", current
    bookings.release(*current.dates)
    outcome, terms = (
        ("venue_clash", current)
        if bookings.clashes(*proposed.dates)
        else ("applied", proposed)
    )
    bookings.hold(*terms.dates)
    return outcome, terms


def evaluate_updates_in_order(updates: DataFrame, conferences: DataFrame) -> DataFrame:
    """Evaluate ``updates(seq, conference_id, cost, start_date, end_date, unreadable)``, where null means unchanged.

    Returns ``seq, conference_id, outcome`` and the resulting terms for each update whose conference exists. Venues
    are folded independently. At a skewed venue, updates to conferences for which no update can succeed are rejected
    in parallel, and the rest are folded in slices of bounded size.
    """
    # A conference without a venue cannot conflict with any other, so it gets its own site key.
    site_key = F.coalesce(
        F.col("venue_id").cast("string"), F.concat(F.lit("#"), "conference_id")
    ).alias("site")
    bookings = conferences.select("conference_id", site_key, *TERM_COLUMNS)
    pending_df = materialize(
        updates.join(bookings.select("conference_id", "site"), "conference_id")
    )
    regular_df, skewed_df = split_skewed_groups(pending_df, ["site"])
    if skewed_df is None:
        return _fold_updates_by_site(regular_df, bookings)
    rejected_df, remaining_df = _reject_infeasible_updates(skewed_df, bookings)
    results = [_fold_updates_by_site(regular_df, bookings), rejected_df]
    for slice_df in iter_group_slices(remaining_df, ["site"]):
        results.append(materialize(_fold_updates_by_site(slice_df, bookings)))
        bookings = materialize(
            apply_updates(
                _filter_to_affected_sites(bookings, slice_df, "site"), results[-1]
            )
        )
    return union_all(results)


def apply_updates(conferences: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return ``conferences`` with the terms from each conference's latest applied update."""
    applied_df = outcomes.filter(F.col("outcome") == "applied").select(
        "conference_id", "seq", *TERM_COLUMNS
    )
    return apply_partial_updates(
        conferences,
        get_latest_per_key(applied_df, "conference_id").drop("seq"),
        "conference_id",
    )


def terms_schema(conferences: DataFrame) -> str:
    """Return the DDL schema of :class:`ConferenceTerms`.

    ``cost`` keeps its stored type, which the talk rollup may have widened.
    """
    return f"cost {conferences.schema['cost'].dataType.simpleString()}, start_date date, end_date date"


def build_initial_bookings(
    conferences: DataFrame, updates: DataFrame, site_col: str
) -> DataFrame:
    """Build the initial state for a fold over ``updates`` from the conferences at the affected sites.

    Conferences referenced by an update keep their ``conference_id`` and terms. All others are aggregated into one
    interval per site and start date.
    """
    target_ids = updates.select("conference_id").distinct()
    flagged_df = mark_matches(
        _filter_to_affected_sites(conferences, updates, site_col), target_ids, "named"
    )
    grouped = flagged_df.groupBy(
        site_col,
        "start_date",
        F.when(F.col("named"), F.col("conference_id")).alias("conference_id"),
    )
    return grouped.agg(F.max("end_date").alias("end_date"), F.max("cost").alias("cost"))


def _filter_to_affected_sites(
    conferences: DataFrame, updates: DataFrame, site_col: str
) -> DataFrame:
    return join_aggregate(
        conferences, updates.select(site_col).distinct(), site_col, "left_semi"
    )


def _reject_infeasible_updates(
    updates: DataFrame, bookings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reject updates to conferences whose terms cannot change. Returns those outcomes and the remaining updates.

    A conference's first applied update must succeed against its current terms. If each of its updates is invalid or
    overlaps a conference that has no updates, none of them can be applied.
    """
    current_df = bookings.select(
        "conference_id", F.struct(*TERM_COLUMNS).alias("present")
    )
    proposed_df = updates.join(current_df, "conference_id").withColumns(
        {c: F.coalesce(c, f"present.{c}") for c in TERM_COLUMNS}
    )
    unchanged_df = bookings.join(
        updates.select("conference_id").distinct(), "conference_id", "left_anti"
    )
    is_invalid = (
        F.col("unreadable") | ~all_not_null(*TERM_COLUMNS) | (F.col("cost") < 0)
    )
    outcome = first_matching_label(
        {"invalid": is_invalid, "venue_clash": F.col("clashes")}
    ).alias("outcome")
    checked_df = mark_overlaps(proposed_df, unchanged_df, "site", "clashes").select(
        "seq", "conference_id", outcome, "present.*"
    )
    checked_df = materialize(checked_df)
    feasible_ids = materialize(
        checked_df.filter(F.col("outcome").isNull()).select("conference_id").distinct()
    )
    return checked_df.join(feasible_ids, "conference_id", "left_anti"), updates.join(
        feasible_ids, "conference_id", "left_semi"
    )


def _fold_updates_by_site(updates: DataFrame, bookings: DataFrame) -> DataFrame:
    schema = f"seq long, conference_id long, outcome string, {terms_schema(bookings)}"
    return fold_groups(
        union_all([updates, build_initial_bookings(bookings, updates, "site")]),
        ["site"],
        ["seq"],
        _process_site_updates,
        schema,
    )


def _process_site_updates(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Load one site's existing conferences, which have a null ``seq`` and sort first, then evaluate its updates."""
    bookings, terms_by_id = IntervalIndex(), {}
    for row in rows:
        if row.seq is None:
            terms_by_id[row.conference_id] = ConferenceTerms.of(row)
            bookings.hold(row.start_date, row.end_date)
        else:
            outcome, terms_by_id[row.conference_id] = try_update(
                bookings, terms_by_id[row.conference_id], row
            )
            yield row.seq, row.conference_id, outcome, *terms_by_id[row.conference_id]
