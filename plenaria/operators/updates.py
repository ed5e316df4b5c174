"""Upsert or partially update the rows of a table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(changes: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest ``seq`` per key. Uses an aggregate, so hot keys shrink before the shuffle."""
    value_cols = [column for column in changes.columns if column != key]
    return changes.groupBy(key).agg(
        *(F.max_by(column, "seq").alias(column) for column in value_cols)
    )


def apply_partial_updates(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update ``df`` with the non-null values of ``changes``, which must have at most one row per key."""
    value_cols = [column for column in changes.columns if column != key]
    joined = df.join(
        changes.select(key, F.struct(*value_cols).alias("_new")), key, "left"
    )
    return joined.withColumns(
        {column: F.coalesce(f"_new.{column}", column) for column in value_cols}
    ).select(*df.columns)


def upsert_rows(df: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows into ``df`` from ``updates``, which must have at most one row per key."""
    return df.join(updates, key, "left_anti").unionByName(updates.select(*df.columns))
