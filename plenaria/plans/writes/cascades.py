"""Deletes and key changes that enforce cascading and restricting foreign keys.

Every request is validated against the table state before the run. For requests that depend on earlier requests,
see :mod:`plenaria.plans.replay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import first_matching_label
from plenaria.operators.joins import join_aggregate, mark_matches
from plenaria.operators.references import (
    get_cascade_tables,
    compute_rekey_impact,
    list_row_refs,
    find_undeletable_rows,
    expand_cascading_deletes,
    with_new_ids,
    without_rows,
)
from plenaria.plans.writes.job import log_requests, make_request_job
from plenaria.schema import ENTITY_TABLES
from plenaria.sources.database import Database, Source
from plenaria.sources.requests import get_row_requests
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, Write, append, replace

_ROW_KEY = ["table_name", "row_id"]


def apply_deletes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete the requested rows and cascade to their dependent rows.

    A delete is a no-op if its row doesn't exist, or if a restricting foreign key references that row or a session
    that the delete would cascade to. Returns the deleted rows as ``table_name, row_id, request_seq``, where
    ``request_seq`` is the earliest request that deletes the row.
    """
    return (
        make_request_job("apply_deletes", _build_delete_writes, verb="delete")
        .run(spark, source, output)
        .read("removed_rows")
    )


def apply_key_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the requested id changes and propagate them to cascading foreign keys.

    Returns ``seq, entity, outcome, n_children``. The outcome is the first match among ``not_found``, ``invalid`` (no
    new id), ``unchanged``, ``taken``, ``blocked``, ``conflict`` (an earlier request with the same old or new id also
    passed the preceding checks) and ``applied``. ``n_children`` counts the child rows updated by the cascade.
    """
    return (
        make_request_job("apply_key_changes", _build_rekey_writes, verb="rekey")
        .run(spark, source, output)
        .read("apply_key_changes")
    )


def _build_delete_writes(db: Database, _: Warehouse) -> list[Write]:
    requests = mark_matches(
        get_row_requests(db, "delete"), list_row_refs(db, ENTITY_TABLES), "found"
    )
    requests = mark_matches(
        requests, find_undeletable_rows(db, ENTITY_TABLES), "blocked"
    )
    outcome = first_matching_label(
        {"not_found": ~F.col("found"), "blocked": F.col("blocked")}, "applied"
    )
    validated = materialize(requests.select("seq", *_ROW_KEY, outcome.alias("outcome")))

    root_deletes = (
        validated.filter(F.col("outcome") == "applied")
        .groupBy(*_ROW_KEY)
        .agg(F.min("seq").alias("seq"))
    )
    all_deletes = expand_cascading_deletes(db, materialize(root_deletes), ENTITY_TABLES)
    deleted = materialize(
        all_deletes.groupBy(*_ROW_KEY).agg(F.min("seq").alias("request_seq"))
    )
    return [
        *(
            replace(table, without_rows(db, table, deleted))
            for table in _collect_table_names(deleted)
        ),
        append("removed_rows", deleted),
        *log_requests("apply_deletes", db, validated, ["applied"]),
    ]


def _build_rekey_writes(db: Database, _: Warehouse) -> list[Write]:
    validated = materialize(_resolve_conflicts(materialize(_validate_key_changes(db))))
    changes = validated.filter(F.col("outcome") == "applied").select(
        *_ROW_KEY, "new_id"
    )
    n_children = F.when(
        F.col("outcome") == "applied", F.zeroifnull("n_cascaded")
    ).otherwise(0)
    outcomes = validated.select(
        "seq", "entity", "outcome", n_children.alias("n_children")
    )
    return [
        *(
            replace(table, with_new_ids(db, table, changes))
            for table in get_cascade_tables(_collect_table_names(changes))
        ),
        *log_requests("apply_key_changes", db, outcomes, ["applied", "unchanged"]),
    ]


def _validate_key_changes(db: Database) -> DataFrame:
    """Return the key change requests with an ``outcome``, which is null if only the conflict check remains."""
    requests = materialize(get_row_requests(db, "rekey"))
    existing_refs = list_row_refs(db, ENTITY_TABLES)
    impact = compute_rekey_impact(
        db, ENTITY_TABLES, among=materialize(requests.select(*_ROW_KEY).distinct())
    )
    with_found_flag = mark_matches(requests, existing_refs, "found")
    flagged = mark_matches(
        with_found_flag, existing_refs.withColumnRenamed("row_id", "new_id"), "taken"
    )
    outcome_conditions = {
        "not_found": ~F.col("found"),
        "invalid": F.col("new_id").isNull(),
        "unchanged": F.col("new_id") == F.col("row_id"),
        "taken": F.col("taken"),
        "blocked": F.col("n_blockers") > 0,
    }
    return join_aggregate(flagged, impact, _ROW_KEY, "left").withColumn(
        "outcome", first_matching_label(outcome_conditions)
    )


def _resolve_conflicts(requests: DataFrame) -> DataFrame:
    candidates = requests.filter(F.col("outcome").isNull())
    for id_col in ("row_id", "new_id"):
        first_seqs = candidates.groupBy("table_name", id_col).agg(
            F.min("seq").alias(f"first_for_{id_col}")
        )
        requests = join_aggregate(requests, first_seqs, ["table_name", id_col], "left")
    has_conflict = F.least("first_for_row_id", "first_for_new_id") < F.col("seq")
    return requests.withColumn(
        "outcome",
        F.coalesce(
            "outcome", first_matching_label({"conflict": has_conflict}, "applied")
        ),
    )


def _collect_table_names(df: DataFrame) -> list[str]:
    return sorted(
        row.table_name for row in df.select("table_name").distinct().collect()
    )
