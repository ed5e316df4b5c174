"""Dry runs that report the impact of deleting a row or changing its id, without modifying any data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.frames import union_all
from plenaria.operators.references import (
    compute_delete_impact,
    compute_rekey_impact,
    row_ref_columns,
    list_row_refs,
)
from plenaria.schema import ENTITY_TABLES, id_column
from plenaria.sources.database import Source, open_database

_COUNT_COLUMNS = ["n_blockers", "n_cascaded"]

# Participants and organizers are excluded because nothing can block their deletion.
_BLOCKABLE_TABLES = ("venues", "committees", "coordinators", "conferences", "sessions")


def delete_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """Preview whether a delete would be rejected, for every row whose deletion can be blocked.

    Columns: ``table_name, row_id, n_blockers, n_cascaded, deletable``. Blockers reference the row, or a session that
    the delete would cascade to, through a RESTRICT foreign key. ``n_cascaded`` counts the rows deleted by cascade.
    """
    db = open_database(spark, source)
    previews = union_all(
        db[table]
        .join(compute_delete_impact(db, table), id_column(table), "left")
        .select(*row_ref_columns(table), *_COUNT_COLUMNS)
        for table in _BLOCKABLE_TABLES
    )
    return previews.fillna(0, _COUNT_COLUMNS).withColumn(
        "deletable", F.col("n_blockers") == 0
    )


def update_key_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """Preview whether an id change would be rejected, for every row of the entity tables.

    Columns: ``table_name, row_id, n_blockers, n_cascaded, changeable``. The new id cascades to ``n_cascaded`` rows.
    """
    db = open_database(spark, source)
    previews = list_row_refs(db, ENTITY_TABLES).join(
        compute_rekey_impact(db, ENTITY_TABLES), ["table_name", "row_id"], "left"
    )
    return previews.fillna(0, _COUNT_COLUMNS).withColumn(
        "changeable", F.col("n_blockers") == 0
    )
