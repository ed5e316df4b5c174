"""Convert a batch's decisions into per-request outcomes and table writes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import first_matching_label
from plenaria.operators.frames import run_concurrently, union_all
from plenaria.operators.moves import apply_updates
from plenaria.operators.references import (
    filter_refs_by_table,
    get_cascade_tables,
    row_ref_columns,
    expand_cascading_deletes,
    with_new_ids,
    without_rows,
)
from plenaria.operators.sieve import BloomPrefilter, prefilter_by_keys, should_prefilter
from plenaria.operators.updates import upsert_rows
from plenaria.plans.replay.batch import Batch
from plenaria.plans.replay.bookings import decide_bookings
from plenaria.plans.replay.identity import get_deletions
from plenaria.plans.replay.inserts import decide_hostings, decide_inserts
from plenaria.plans.replay.layers import decide_identities
from plenaria.plans.replay.questions import answer_presence, answer_reports
from plenaria.plans.writes.conferences import hosting_links
from plenaria.plans.writes.inserts import accepted_rows
from plenaria.schema import (
    CASCADE,
    ENTITIES,
    ENTITY_TABLES,
    PERSON_FIELDS,
    RELATIONS,
    get_child_relations,
    id_column,
)
from plenaria.sources.database import Database
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Write, append, replace


@dataclass(frozen=True)
class Decisions:
    """All decisions for a batch. ``inserts`` maps each table to its insert requests and their outcomes."""

    identities: DataFrame
    bookings: DataFrame
    inserts: dict[str, DataFrame]
    hostings: DataFrame


def decide(batch: Batch) -> Decisions:
    """Run every decision layer. Any layer may truncate the batch, so results are filtered to its range last."""
    identities = decide_identities(batch)
    bookings = decide_bookings(batch, identities)
    inserts = decide_inserts(batch, identities, bookings)
    hostings = decide_hostings(
        batch, bookings, inserts["conferences"].filter("outcome = 'accepted'")
    )
    tasks = [
        partial(materialize, batch.within(df)) for df in (hostings, *inserts.values())
    ]
    hostings, *insert_results = run_concurrently(batch.db.spark, tasks)
    return Decisions(
        batch.within(identities),
        batch.within(bookings),
        dict(zip(inserts, insert_results)),
        hostings,
    )


def build_outcomes(batch: Batch, decisions: Decisions) -> DataFrame:
    """Return ``seq, verb, entity, outcome, new_id, n_participants`` for every request in the batch."""
    db = batch.db
    changes = union_all([decisions.identities, decisions.bookings]).filter(
        "verb IN ('delete', 'rekey', 'upsert', 'update')"
    )
    outcome_dfs = [
        changes.select("seq", "outcome"),
        batch.upserts.filter("outcome <> 'accepted'").select("seq", "outcome"),
        answer_presence(db, decisions.identities),
        answer_reports(db, decisions.identities),
    ]
    for table, inserts in decisions.inserts.items():
        new_id = F.when(F.col("outcome") == "accepted", F.col(id_column(table)))
        outcome_dfs.append(inserts.select("seq", "outcome", new_id.alias("new_id")))

    targets_row = F.col("verb").isin("delete", "rekey") & F.col("entity").isin(
        *ENTITIES
    )
    targets_conference = F.col("verb").isin("update", "report") & (
        F.col("entity") == "conference"
    )
    default_outcome = first_matching_label(
        {"not_found": targets_row | targets_conference}, "unsupported"
    )
    requests = batch.within(db.once("requests", "verb", "entity")).join(
        union_all(outcome_dfs), "seq", "left"
    )
    outcome = F.coalesce("outcome", default_outcome).alias("outcome")
    return requests.select("seq", "verb", "entity", outcome, "new_id", "n_participants")


def build_table_writes(batch: Batch, decisions: Decisions) -> list[Write]:
    """Build the writes that apply the batch's net changes.

    A table is overwritten only if its existing rows change. Otherwise, any new rows are appended.
    """
    db = batch.db
    row_changes = materialize(
        _summarize_row_changes(union_all([decisions.identities, decisions.bookings]))
    )
    stored_changes = row_changes.filter("born IS NULL")
    deleted = stored_changes.filter("deleted").select("table_name", "row_id")
    participant_ids = filter_refs_by_table(
        stored_changes.filter("deleted OR new_id IS NOT NULL"), "participants"
    ).select("participant_id")
    prefiltered_db = db.with_tables(
        admissions=prefilter_by_keys(db["admissions"], participant_ids)
    )
    removed = materialize(
        expand_cascading_deletes(prefiltered_db, deleted, ENTITY_TABLES)
    )
    rekeyed = stored_changes.filter("new_id IS NOT NULL").select(
        "table_name", "row_id", "new_id"
    )

    upserted = row_changes.filter("NOT deleted").join(
        batch.upserts.select("seq", *PERSON_FIELDS), "seq"
    )
    updated_participants = upserted.filter("born IS NULL").withColumnRenamed(
        "row_id", "participant_id"
    )
    final_id = F.coalesce("new_id", "row_id").alias("participant_id")
    new_participants = upserted.filter("born IS NOT NULL").select(
        final_id, *PERSON_FIELDS
    )

    updated_conferences = decisions.bookings.filter(
        "verb = 'update' AND outcome = 'applied'"
    )
    updated_refs = [
        updated_participants.select(*row_ref_columns("participants")),
        updated_conferences.select(*row_ref_columns("conferences")),
    ]
    touched_refs = materialize(
        union_all(
            [
                removed,
                rekeyed.drop("new_id"),
                *updated_refs,
                *_find_cascaded_rows(prefiltered_db, rekeyed),
            ]
        )
    )
    changed_tables = set(touched_refs.agg(F.collect_set("table_name")).first()[0])
    affected_db, untouched = _split_untouched_rows(
        db, sorted(changed_tables), touched_refs
    )
    updated_db = affected_db.with_tables(
        participants=upsert_rows(
            affected_db["participants"], updated_participants, "participant_id"
        ),
        conferences=apply_updates(
            affected_db["conferences"], decisions.bookings.filter("verb = 'update'")
        ),
    )

    writes = []
    inserted = _get_inserted_rows(batch, decisions)
    for table in get_cascade_tables(ENTITY_TABLES):
        parts = (
            [without_rows(updated_db, table, removed)]
            if table in changed_tables
            else []
        )
        parts += [inserted[table]] if table in inserted else []
        if parts:
            df = with_new_ids(
                db.with_tables(**{table: union_all(parts)}), table, rekeyed
            )
            df = df.unionByName(new_participants) if table == "participants" else df
            df = df.unionByName(untouched[table]) if table in untouched else df
            writes.append((replace if table in changed_tables else append)(table, df))
    return writes


def _split_untouched_rows(
    db: Database, tables: list[str], touched_refs: DataFrame
) -> tuple[Database, dict[str, DataFrame]]:
    """Return ``db`` with its large ``tables`` prefiltered by ``touched_refs``, and the other rows to copy unchanged."""
    affected, untouched = {}, {}
    for table in tables:
        if should_prefilter(db[table]):
            affected[table], untouched[table] = BloomPrefilter(
                filter_refs_by_table(touched_refs, table)
            ).split(db[table], id_column(table))
    return db.with_tables(**affected), untouched


def _find_cascaded_rows(db: Database, rekeyed: DataFrame) -> Iterator[DataFrame]:
    """Yield references to the stored rows whose foreign keys are updated by a cascading rekey."""
    for table in ENTITY_TABLES:
        for child, foreign_key in get_child_relations(table):
            if foreign_key.on_rekey == CASCADE:
                child_rows = db[child].join(
                    filter_refs_by_table(rekeyed, table),
                    foreign_key.column,
                    "left_semi",
                )
                yield child_rows.select(*row_ref_columns(RELATIONS[child].table))


def _summarize_row_changes(decisions: DataFrame) -> DataFrame:
    """Return each changed row's ``deleted`` flag, its latest ``new_id`` and the ``seq`` of its latest upsert."""

    def seq_for_verb(verb: str) -> Column:
        return F.when(F.col("verb") == verb, F.col("seq"))

    applied = decisions.filter(
        "outcome = 'applied' AND verb IN ('delete', 'rekey', 'upsert')"
    )
    return applied.groupBy("table_name", F.col("origin").alias("row_id"), "born").agg(
        F.bool_or(F.col("verb") == "delete").alias("deleted"),
        F.max_by("new_id", seq_for_verb("rekey")).alias("new_id"),
        F.max(seq_for_verb("upsert")).alias("seq"),
    )


def _get_inserted_rows(batch: Batch, decisions: Decisions) -> dict[str, DataFrame]:
    """Return the inserted rows that remain at the end of the batch, by table.

    No request references a row inserted in the same batch, so only a cascading delete can remove one, and that
    applies only to sessions.
    """
    deleted_coordinators = get_deletions(decisions.identities, "coordinators")
    sessions = decisions.inserts["sessions"].join(
        deleted_coordinators, "coordinator_id", "left_anti"
    )
    deleted_conferences = get_deletions(
        decisions.identities, "conferences"
    ).withColumnRenamed("conference_id", "conference_origin")
    inserts = decisions.inserts | {
        "sessions": sessions.join(deleted_conferences, "conference_origin", "left_anti")
    }
    inserted = {
        table: accepted_rows(requests, table) for table, requests in inserts.items()
    }
    return inserted | {"conference_links": hosting_links(batch.db, decisions.hostings)}
