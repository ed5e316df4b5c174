"""Referential actions (cascade and restrict) for deletes and key updates, driven by the declared foreign keys.

Rows of any table are identified by a row reference: ``table_name`` and ``row_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.operators.constraints import parent_id
from plenaria.operators.frames import union_all
from plenaria.operators.joins import join_aggregate
from plenaria.operators.spreading import repartition_by_size
from plenaria.schema import (
    CASCADE,
    RELATIONS,
    RESTRICT,
    ForeignKey,
    get_child_relations,
    id_column,
    get_relations,
)
from plenaria.sources.database import Database


def row_ref_columns(table: str) -> list[Column]:
    """Return the ``table_name`` and ``row_id`` expressions for ``table``, reading the id from its id column name."""
    return [F.lit(table).alias("table_name"), F.col(id_column(table)).alias("row_id")]


def list_row_refs(db: Database, tables: Iterable[str]) -> DataFrame:
    """Return ``table_name, row_id`` for every row in ``tables``."""
    return union_all(db[table].select(*row_ref_columns(table)) for table in tables)


def filter_refs_by_table(refs: DataFrame, table: str) -> DataFrame:
    """Return the references to ``table``, with ``row_id`` renamed to that table's id column."""
    return (
        refs.filter(F.col("table_name") == table)
        .drop("table_name")
        .withColumnRenamed("row_id", id_column(table))
    )


def get_cascade_tables(tables: Iterable[str]) -> list[str]:
    """Return ``tables`` and the child tables that their id updates cascade to."""
    parents = dict.fromkeys(tables)
    children = [
        child
        for table in parents
        for child, fk in get_child_relations(table)
        if fk.on_rekey == CASCADE
    ]
    return list(parents | dict.fromkeys(RELATIONS[child].table for child in children))


def find_undeletable_rows(db: Database, tables: Iterable[str]) -> DataFrame:
    """Return ``table_name, row_id`` of rows whose delete a RESTRICT foreign key blocks, directly or via a cascade."""
    return union_all(
        ids.select(*row_ref_columns(table))
        for table in tables
        for ids in _iter_restricted_ids(db, table)
    ).distinct()


def compute_delete_impact(db: Database, table: str) -> DataFrame:
    """Recursively compute ``n_blockers`` and ``n_cascaded`` for each referenced id of ``table``."""
    id_col, impacts = id_column(table), []
    for child, fk in get_child_relations(table):
        children = db.once(child, id_col)
        is_restricted = int(fk.on_delete == RESTRICT)
        impacts.append(
            children.select(
                id_col,
                F.lit(is_restricted).alias("n_blockers"),
                F.lit(1 - is_restricted).alias("n_cascaded"),
            )
        )
        if not is_restricted and get_child_relations(child):
            impacts.append(
                children.join(compute_delete_impact(db, child), id_column(child)).drop(
                    id_column(child)
                )
            )
    return (
        union_all(impacts)
        .groupBy(id_col)
        .agg(*(F.sum(name).alias(name) for name in ("n_blockers", "n_cascaded")))
    )


def compute_rekey_impact(
    db: Database, tables: Iterable[str], among: DataFrame | None = None
) -> DataFrame:
    """Count the child rows that would block an id update and those that it would cascade to.

    Returns ``table_name, row_id, n_blockers, n_cascaded``. ``among`` limits the count to the given parent rows before
    the children are deduplicated, which is the expensive step.
    """

    def get_child_refs(
        child: str, fk: ForeignKey, parent_refs: DataFrame | None
    ) -> DataFrame:
        children = db[child].filter(F.col(fk.column).isNotNull())
        if parent_refs is not None:
            children = join_aggregate(
                children,
                filter_refs_by_table(parent_refs, fk.parent),
                fk.column,
                "left_semi",
            )
        return children.select(
            *row_ref_columns(fk.parent),
            F.lit(child).alias("child"),
            F.col(id_column(RELATIONS[child].table)).alias("child_id"),
            F.lit(fk.on_rekey == RESTRICT).alias("blocks"),
        )

    child_relations = [
        relation for table in tables for relation in get_child_relations(table)
    ]
    all_refs = union_all(
        get_child_refs(child, fk, None) for child, fk in child_relations
    )
    refs = (
        all_refs
        if among is None
        else union_all(
            get_child_refs(child, fk, among) for child, fk in child_relations
        )
    )
    return (
        repartition_by_size(refs, "table_name", "row_id", like=all_refs)
        .distinct()
        .groupBy("table_name", "row_id")
        .agg(
            F.count_if("blocks").alias("n_blockers"),
            F.count_if(~F.col("blocks")).alias("n_cascaded"),
        )
    )


def expand_cascading_deletes(
    db: Database, deleted: DataFrame, tables: Iterable[str]
) -> DataFrame:
    """Return the ``deleted`` rows of ``tables`` plus all cascaded deletes, which inherit any extra columns."""
    return union_all(
        [
            deleted,
            *(
                cascaded
                for table in tables
                for cascaded in _iter_cascaded_rows(db, deleted, table)
            ),
        ]
    )


def without_rows(db: Database, table: str, removed: DataFrame) -> DataFrame:
    """Return ``table`` without the ``removed`` rows."""
    return db[table].join(
        filter_refs_by_table(removed, table), id_column(table), "left_anti"
    )


def with_new_ids(db: Database, table: str, changes: DataFrame) -> DataFrame:
    """Apply ``changes(table_name, row_id, new_id)`` to the id column and cascading foreign keys of ``table``."""
    join_keys = {table: F.col(id_column(table))} if get_child_relations(table) else {}
    for relation in get_relations(table):
        for fk in relation.foreign_keys:
            if fk.on_rekey == CASCADE:
                join_keys[fk.parent] = parent_id(table, fk.parent)
    df = db[table]
    for target, join_key in join_keys.items():
        column = id_column(target)
        id_mapping = changes.filter(F.col("table_name") == target).select(
            "row_id", "new_id"
        )
        df = df.join(id_mapping, join_key == F.col("row_id"), "left")
        df = df.withColumn(column, F.coalesce("new_id", column)).drop(
            "row_id", "new_id"
        )
    return df


def _iter_restricted_ids(db: Database, table: str) -> Iterable[DataFrame]:
    for child, fk in get_child_relations(table):
        if fk.on_delete == RESTRICT:
            yield db[child].select(fk.column)
        elif restricted_child_ids := list(_iter_restricted_ids(db, child)):
            yield db[child].join(
                union_all(restricted_child_ids).distinct(),
                id_column(child),
                "left_semi",
            ).select(fk.column)


def _iter_cascaded_rows(
    db: Database, deleted: DataFrame, table: str
) -> Iterable[DataFrame]:
    for child, fk in get_child_relations(table):
        if fk.on_delete == CASCADE:
            child_table = RELATIONS[child].table
            children = db[child].select(*row_ref_columns(child_table), fk.column)
            cascaded = children.join(
                filter_refs_by_table(deleted, table), fk.column
            ).drop(fk.column)
            yield cascaded
            yield from _iter_cascaded_rows(db, cascaded, child_table)
