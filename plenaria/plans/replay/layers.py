"""Decide deletes, rekeys and upserts for all entities except venues, in dependency order from unreferenced rows up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null
from plenaria.operators.frames import union_all
from plenaria.operators.references import row_ref_columns, list_row_refs
from plenaria.operators.sieve import BloomPrefilter, should_prefilter
from plenaria.plans.replay.batch import Batch
from plenaria.plans.replay.identity import (
    NEVER,
    get_deletions,
    resolve_read_only_requests,
    get_resolved_lookups,
    resolve_requests,
)
from plenaria.schema import id_column
from plenaria.sources.database import Database
from plenaria.sources.scratch import materialize


def decide_identities(batch: Batch) -> DataFrame:
    """Return the first three layers' decisions, as from :func:`~plenaria.plans.replay.identity.resolve_requests`."""
    db = batch.db
    people_decisions = _decide_people(batch)
    session_holds = [
        build_parent_holds(
            db["admissions"],
            "session_id",
            get_deletions(people_decisions, "participants"),
        ),
        *(
            db[table].select("session_id", F.lit(NEVER).alias("until"))
            for table in ("talks", "extras")
        ),
    ]
    sessions = db["sessions"].select("session_id", "conference_id", "coordinator_id")
    sessions = materialize(
        sessions.join(
            _get_latest_hold(session_holds, "session_id", "until"), "session_id", "left"
        )
    )
    committee_coordinator_decisions = _decide_committees_and_coordinators(
        batch, people_decisions, sessions
    )
    decisions = union_all(
        [
            people_decisions,
            committee_coordinator_decisions,
            *_decide_conferences_and_sessions(
                batch, people_decisions, committee_coordinator_decisions, sessions
            ),
        ]
    )
    lookups = resolve_read_only_requests(
        _get_read_only_requests(db),
        decisions,
        list_row_refs(db, ["participants", "conferences"]),
    )
    return materialize(union_all([decisions, lookups]))


def build_parent_holds(
    children: DataFrame, parent_column: str, deletions: DataFrame
) -> DataFrame:
    """Return one hold per child row on its parent, lasting ``until`` a match in ``deletions`` removes the child."""
    joined = _join_deletions(children, deletions)
    return joined.select(
        parent_column, F.coalesce("deleted_at", F.lit(NEVER)).alias("until")
    )


def with_hold_expiry(
    db: Database, table: str, on_delete: list[DataFrame], on_rekey: list[DataFrame]
) -> DataFrame:
    """Return row references for ``table`` with the ``seq`` at which their last delete and rekey holds expire."""
    df = db[table]
    holds_by_column = {"delete_after": on_delete, "rekey_after": on_rekey}
    for column, holds in holds_by_column.items():
        if holds:
            df = df.join(
                _get_latest_hold(holds, id_column(table), column),
                id_column(table),
                "left",
            )
    return df.select(
        *row_ref_columns(table),
        *(column for column, holds in holds_by_column.items() if holds),
    )


def get_deletes_and_rekeys(batch: Batch, *tables: str) -> DataFrame:
    """Return the delete and rekey requests for ``tables``."""
    return batch.changes.filter(F.col("table_name").isin(*tables))


def _join_deletions(df: DataFrame, deletions: DataFrame) -> DataFrame:
    """Left join the output of :func:`get_deletions`. Few rows match, so prefiltering avoids shuffling the rest."""
    join_key = deletions.columns[0]
    if not should_prefilter(df):
        return df.join(deletions, join_key, "left")
    candidates, unmatched = BloomPrefilter(deletions.select(join_key)).split(
        df, join_key
    )
    return union_all([candidates.join(deletions, join_key, "left"), unmatched])


def _get_latest_hold(holds: list[DataFrame], key_column: str, alias: str) -> DataFrame:
    return (
        union_all(hold.select(key_column, "until") for hold in holds)
        .groupBy(key_column)
        .agg(F.max("until").alias(alias))
    )


def _to_events(
    requests: DataFrame, verb: str, table: str, *extra_columns: Column | str
) -> DataFrame:
    return requests.select(
        "seq", F.lit(verb).alias("verb"), *row_ref_columns(table), *extra_columns
    )


def _get_new_sessions(batch: Batch) -> DataFrame:
    return batch.inserts["session"].filter(all_not_null("session_date", "session_time"))


def _decide_people(batch: Batch) -> DataFrame:
    requests = [
        get_deletes_and_rekeys(batch, "participants", "organizers"),
        _to_events(
            batch.upserts.filter("outcome = 'accepted'"), "upsert", "participants"
        ),
    ]
    return resolve_requests(
        batch,
        union_all(requests),
        list_row_refs(batch.db, ["participants", "organizers"]),
    )


def _decide_committees_and_coordinators(
    batch: Batch, people_decisions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Decide committee and coordinator requests.

    A session with a hold cannot be deleted, even by cascade, so it blocks deleting its coordinator for just as long.
    """
    db = batch.db
    member_holds = [
        build_parent_holds(
            db["organizers"],
            "committee_id",
            get_deletions(people_decisions, "organizers"),
        )
    ]
    stored_rows = [
        with_hold_expiry(db, "committees", member_holds, member_holds),
        with_hold_expiry(db, "coordinators", [sessions], []),
    ]
    requests = [
        get_deletes_and_rekeys(batch, "committees", "coordinators"),
        _to_events(_get_new_sessions(batch), "use", "coordinators"),
    ]
    return resolve_requests(batch, union_all(requests), union_all(stored_rows))


def _decide_conferences_and_sessions(
    batch: Batch,
    people_decisions: DataFrame,
    coordinator_decisions: DataFrame,
    sessions: DataFrame,
) -> list[DataFrame]:
    """Alternate between conference and session decisions until they converge.

    Deleting a conference cascades to its sessions, and deleting its last session allows it to be rekeyed. Each
    iteration corrects at least the earliest wrong decision, and one iteration is almost always enough.
    """
    db = batch.db
    deleted_coordinators = get_deletions(coordinator_decisions, "coordinators")
    sessions = _join_deletions(
        sessions, deleted_coordinators.withColumnRenamed("deleted_at", "chair_gone")
    )
    sessions = materialize(sessions.drop("coordinator_id"))
    assignment_holds = build_parent_holds(
        db["assignments"],
        "conference_id",
        get_deletions(people_decisions, "organizers"),
    )
    assignment_holds = materialize(
        _get_latest_hold([assignment_holds], "conference_id", "until")
    )
    coordinator_lookups = get_resolved_lookups(
        coordinator_decisions, "coordinators", "coordinator_id"
    )
    requests = materialize(
        _get_conference_requests(batch, coordinator_lookups, deleted_coordinators)
    )

    def decide_conferences(sessions_with_deletions: DataFrame) -> DataFrame:
        rekey_holds = sessions_with_deletions.select(
            "conference_id",
            F.least("chair_gone", "deleted_at", F.lit(NEVER)).alias("until"),
        )
        return resolve_requests(
            batch,
            requests,
            with_hold_expiry(
                db,
                "conferences",
                [assignment_holds, sessions],
                [assignment_holds, rekey_holds],
            ),
        )

    def decide_sessions(conference_decisions: DataFrame) -> DataFrame:
        stored_rows = _join_deletions(
            sessions, get_deletions(conference_decisions, "conferences")
        ).select(
            *row_ref_columns("sessions"),
            F.col("until").alias("delete_after"),
            F.col("until").alias("rekey_after"),
            F.least("chair_gone", "deleted_at").alias("ends_at"),
        )
        return resolve_requests(
            batch, get_deletes_and_rekeys(batch, "sessions"), stored_rows
        )

    previous = decide_conferences(sessions.withColumn("deleted_at", F.lit(NEVER)))
    while True:
        session_decisions = decide_sessions(previous)
        revised = decide_conferences(
            _join_deletions(sessions, get_deletions(session_decisions, "sessions"))
        )
        combined_deletions = get_deletions(
            batch.within(previous.unionByName(revised)), "conferences"
        )
        if (
            combined_deletions.groupBy(*combined_deletions.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return [session_decisions, revised]
        previous = revised


def _get_conference_requests(
    batch: Batch, coordinator_lookups: DataFrame, deleted_coordinators: DataFrame
) -> DataFrame:
    """Return conference deletes and rekeys, plus a ``use`` event for each new session.

    A new session blocks rekeying its conference until the session's coordinator is deleted.
    """
    new_sessions = _get_new_sessions(batch).join(
        build_parent_holds(coordinator_lookups, "seq", deleted_coordinators),
        "seq",
        "left",
    )
    holds = _to_events(
        new_sessions, "use", "conferences", F.col("until").alias("rekey_after")
    )
    return union_all([get_deletes_and_rekeys(batch, "conferences"), holds])


def _get_read_only_requests(db: Database) -> DataFrame:
    """Return ``use`` events for the ids referenced by queries and updates."""
    is_presence = F.col("verb") == "presence"
    targets_conference = is_presence | (
        (F.col("entity") == "conference") & F.col("verb").isin("update", "report")
    )
    participant_events = _to_events(
        db["requests"].filter(is_presence), "use", "participants"
    )
    return participant_events.unionByName(
        _to_events(db["requests"].filter(targets_conference), "use", "conferences")
    ).distinct()
