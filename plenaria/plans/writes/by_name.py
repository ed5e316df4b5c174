"""Insert rows into any table by column name, allowing later rows to reference the ids returned by earlier inserts.

An insert depends only on its parents and on earlier rows with the same key, and ids don't depend on outcomes. This avoids
row-by-row processing: tables are validated with joins in dependency order, parents first, and committed together.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, any_of, first_matching_label, is_true
from plenaria.operators.constraints import (
    unique_key_columns,
    mark_row_violations,
    missing_value_conditions,
)
from plenaria.operators.frames import run_concurrently, union_all
from plenaria.operators.joins import join_aggregate, mark_matches
from plenaria.operators.serials import highest_id, with_derived_ids, with_serial_ids
from plenaria.plans.writes.inserts import accepted_rows
from plenaria.plans.writes.job import FeedJob, log_requests
from plenaria.schema import (
    AS_OF,
    RELATIONS,
    CONSTRAINED_TABLES,
    TABLES,
    Relation,
    id_column,
    get_parent_tables,
)
from plenaria.sources.database import Database, Source
from plenaria.sources.follow_ups import with_typed_fields
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, Write, append

_JOB_NAME = "insert_by_name"
_RELATIONS_BY_ENTITY = {
    name.removesuffix("s"): relation for name, relation in RELATIONS.items()
}
_UNKNOWN_ENTITY = "unknown"
# Rows in these tables are identified by their natural key, so inserts are not allocated an id.
_LINK_TABLES = ("conference_links", "admissions")
_OMITTED_COLUMNS = {
    "talk": ("social_flag", "break_flag"),
    "admission": ("admitted_at",),
}


def insert_by_name(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Apply the inserts in the follow-up feed, which reference their parents by id or by the ``seq`` of an earlier insert.

    Returns ``seq``, ``outcome`` (the first match among ``malformed``, ``invalid``, ``orphan``, ``duplicate`` and ``accepted``)
    and the new ``row_id``, which is null for links and admissions. Even rejected inserts consume an id, and rejecting a parent
    cascades to its descendants. Booking, budget and hosting rules don't apply, and talks are not charged.
    """
    job = FeedJob(
        _JOB_NAME, "follow_ups", partial(_insert, as_of=as_of), only="verb = 'insert'"
    )
    outcomes = job.run(spark, source, output).read(_JOB_NAME)
    return outcomes.select(
        "seq",
        "outcome",
        F.when(F.col("outcome") == "accepted", F.col("drawn_id")).alias("row_id"),
    )


def resolve_returned_ids(
    follow_ups: DataFrame, entity: str, warehouse: Warehouse
) -> DataFrame:
    """Resolve ``seq`` references to ``entity`` into the id returned by that earlier insert, or null if there is none.

    Only inserts recorded in ``warehouse`` are considered.
    """
    fk_column = f"{entity}_id"
    returned_id = F.lit(None)
    referenced_seq = F.col(_seq_column_name(fk_column))
    if _JOB_NAME in warehouse:
        inserts = _get_returned_ids(
            warehouse.read(_JOB_NAME).filter(F.col("table_name") == f"{entity}s")
        )
        follow_ups = follow_ups.join(inserts, referenced_seq == F.col("since"), "left")
        returned_id = F.when(F.col("since") < F.col("seq"), F.col("held"))
    resolved = follow_ups.withColumn(
        fk_column,
        F.when(referenced_seq.isNull(), F.col(fk_column)).otherwise(returned_id),
    )
    return resolved.drop("since", "held")


def _insert(db: Database, warehouse: Warehouse, as_of: date) -> list[Write]:
    requests, validated_tables = _partition_by_entity(db["follow_ups"]), {}
    ids = _allocate_ids(requests, db, warehouse)

    def validate_inserts(table: str) -> DataFrame:
        rows = union_all(
            _parse_inserts(requests, entity, relation)
            for entity, relation in _RELATIONS_BY_ENTITY.items()
            if relation.table == table
        )
        rows = _resolve_foreign_keys(
            _assign_ids(rows, table, ids), table, db, warehouse, validated_tables
        )
        return _with_outcome(mark_row_violations(rows, table, as_of), table, db)

    while pending_tables := [
        table for table in CONSTRAINED_TABLES if table not in validated_tables
    ]:
        ready_tables = [
            table
            for table in pending_tables
            if all(parent in validated_tables for parent in get_parent_tables(table))
        ]
        validated_tables |= zip(
            ready_tables,
            run_concurrently(
                db.spark, [partial(validate_inserts, table) for table in ready_tables]
            ),
        )

    writes = []
    outcomes = [
        requests.filter(F.col("filed_under") == _UNKNOWN_ENTITY).select(
            "seq", F.lit("malformed").alias("outcome")
        )
    ]
    for table, rows in validated_tables.items():
        outcomes.append(
            rows.select("seq", "outcome", F.lit(table).alias("table_name"), "drawn_id")
        )
        new_rows = accepted_rows(rows, table)
        writes.append(
            append(
                table,
                (
                    with_derived_ids(new_rows, db[table])
                    if table in _LINK_TABLES
                    else new_rows
                ),
            )
        )
    deduplicated_db = db.with_tables(follow_ups=requests.drop("log_row", "filed_under"))
    return [
        *writes,
        *log_requests(
            _JOB_NAME, deduplicated_db, union_all(outcomes), ["accepted"], "follow_ups"
        ),
    ]


def _partition_by_entity(follow_ups: DataFrame) -> DataFrame:
    """Deduplicate follow-ups, add a unique ``log_row`` id, and partition by entity (``filed_under``) for partition pruning.

    Entities that have no table can be arbitrary text, so they share a single partition.
    """
    entity = F.col("entity")
    partition_key = F.when(
        ~entity.isin(*_RELATIONS_BY_ENTITY), _UNKNOWN_ENTITY
    ).otherwise(entity)
    requests = follow_ups.distinct().withColumns(
        {"log_row": F.monotonically_increasing_id(), "filed_under": partition_key}
    )
    return materialize(requests, partition_by="filed_under")


def _allocate_ids(requests: DataFrame, db: Database, warehouse: Warehouse) -> DataFrame:
    """Return ``log_row, drawn_id, table_name`` for the inserts that need an id. Ids for all tables are allocated together."""
    table_by_entity = {
        entity: relation.table
        for entity, relation in _RELATIONS_BY_ENTITY.items()
        if relation.table not in _LINK_TABLES
    }
    inserts = requests.filter(F.col("filed_under").isin(*table_by_entity)).selectExpr(
        "log_row", "seq", "filed_under AS table_name"
    )
    inserts = inserts.replace(table_by_entity, subset="table_name")
    last_ids = {
        table: _get_last_id(table, db, warehouse)
        for table in CONSTRAINED_TABLES
        if table not in _LINK_TABLES
    }
    last_id = F.coalesce(
        *(
            F.when(F.col("table_name") == table, max_id)
            for table, max_id in last_ids.items()
        )
    )
    inserts_with_ids = with_serial_ids(inserts, "drawn_id", last_id, per=["table_name"])
    return materialize(
        inserts_with_ids.select("log_row", "drawn_id", "table_name"),
        partition_by="table_name",
    )


def _get_last_id(table: str, db: Database, warehouse: Warehouse) -> Column:
    """Return the highest id allocated for ``table``, including ids consumed by rejected inserts in earlier runs."""
    used_ids = [db[table].select(F.col(id_column(table)).alias("drawn_id"))]
    if _JOB_NAME in warehouse:
        used_ids.append(warehouse.read(_JOB_NAME).filter(F.col("table_name") == table))
    return highest_id("drawn_id", *used_ids)


def _parse_inserts(requests: DataFrame, entity: str, relation: Relation) -> DataFrame:
    """Parse one entity's inserts into its table's schema, excluding the id and adding each parent's ``seq`` reference."""
    fields = TABLES[relation.table].fields[1:]
    ignored_columns = ("kind", *_OMITTED_COLUMNS.get(entity, ()))
    value_columns = [
        field.name
        for field in fields
        if not field.name.endswith("_id") and field.name not in ignored_columns
    ]
    fk_columns = [key.column for key in relation.foreign_keys]
    expressions = {name: F.col(name) for name in (*value_columns, *fk_columns)} | {
        "kind": F.lit(relation.kind)
    }
    columns = [
        expressions.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in fields
    ]
    parsed = with_typed_fields(
        requests.filter(F.col("filed_under") == entity), value_columns
    )
    return parsed.select(
        "log_row",
        "seq",
        "malformed",
        "unreadable",
        *columns,
        *map(_seq_column_name, fk_columns),
    )


def _assign_ids(rows: DataFrame, table: str, ids: DataFrame) -> DataFrame:
    """Replace ``log_row`` with the allocated id, as both the table's id column and ``drawn_id``.

    Link tables get only a null ``drawn_id``.
    """
    if table in _LINK_TABLES:
        return rows.withColumn("drawn_id", F.lit(None).cast("long")).drop("log_row")
    rows_with_ids = rows.join(ids.filter(F.col("table_name") == table), "log_row").drop(
        "log_row", "table_name"
    )
    return rows_with_ids.withColumn(id_column(table), F.col("drawn_id"))


def _resolve_foreign_keys(
    rows: DataFrame,
    table: str,
    db: Database,
    warehouse: Warehouse,
    validated_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Resolve each foreign key to the id of an existing or previously accepted row, or to null if there is no match.

    Parents inserted in this run are keyed by both id and ``seq``, so a single join handles both reference types.
    """
    seq = F.col("seq")
    parent_seq = F.col("since")
    is_keyed_by_seq = F.col("under_seq")
    parent_key = F.when(is_keyed_by_seq, parent_seq).otherwise(F.col("held"))
    is_parent_visible = F.when(is_keyed_by_seq, parent_seq < seq).otherwise(
        ~is_true(parent_seq > seq)
    )
    for parent in get_parent_tables(table):
        fk_column = id_column(parent)
        new_parents = _get_returned_ids(validated_tables[parent]).withColumn(
            "under_seq", F.explode(F.lit([False, True]))
        )
        existing_parents = db[parent].select(
            F.col(fk_column).alias("held"), F.lit(False).alias("under_seq")
        )
        key_type_matches = F.when(is_keyed_by_seq, F.isnull(fk_column)).otherwise(
            F.isnotnull(fk_column)
        )
        join_condition = (
            F.coalesce(fk_column, _seq_column_name(fk_column)) == parent_key
        ) & key_type_matches
        rows = resolve_returned_ids(rows, parent.removesuffix("s"), warehouse)
        rows = rows.join(
            union_all([new_parents, existing_parents]), join_condition, "left"
        )
        rows = rows.withColumn(
            fk_column, F.when(is_parent_visible, F.col("held"))
        ).drop(*new_parents.columns)
    return rows


def _get_returned_ids(inserts: DataFrame) -> DataFrame:
    return inserts.filter("outcome = 'accepted'").selectExpr(
        "seq AS since", "drawn_id AS held"
    )


def _with_outcome(rows: DataFrame, table: str, db: Database) -> DataFrame:
    missing_conditions = missing_value_conditions(table)
    is_orphan = any_of(
        missing_conditions.pop(id_column(parent)) for parent in get_parent_tables(table)
    )
    is_invalid = any_of(
        [
            F.col("unreadable"),
            F.col("too_long"),
            F.col("check"),
            *missing_conditions.values(),
        ]
    )
    rejection_conditions = {
        "malformed": F.col("malformed"),
        "invalid": is_invalid,
        "orphan": is_orphan,
    }
    key_columns = unique_key_columns(table)
    is_accepted = F.col("outcome") == "accepted"
    rows = materialize(
        rows.withColumns(
            key_columns
            | {"outcome": first_matching_label(rejection_conditions, "accepted")}
        )
    )
    if not key_columns:
        return rows
    first_per_key = (
        rows.filter(is_accepted).groupBy(*key_columns).agg(F.min("seq").alias("seq"))
    )
    existing_keys = (
        db[table]
        .withColumns(key_columns)
        .filter(all_not_null(*key_columns))
        .select(*key_columns)
    )
    new_key_seqs = first_per_key.join(
        join_aggregate(existing_keys, first_per_key, key_columns, "left_semi"),
        list(key_columns),
        "left_anti",
    ).select("seq")
    outcome = first_matching_label(
        {"duplicate": is_accepted & ~F.col("is_first")}, F.col("outcome")
    )
    return materialize(
        mark_matches(rows, new_key_seqs, "is_first").withColumn("outcome", outcome)
    )


def _seq_column_name(pointer: str) -> str:
    return f"{pointer.removesuffix('_id')}_seq"
