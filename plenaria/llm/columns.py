"""Column expressions and joins shared by the corpus operators. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_KEY = "spark.plenaria.maxBroadcastBytes"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array column."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the elements of ``items`` at the 0-based ``positions``, in time linear in the size of both arrays."""
    return let(
        items,
        lambda arr: F.transform(
            F.array_except(indices(F.size(arr)), positions), lambda i: arr[i]
        ),
    )


def row_key(*content_cols: Column | str) -> Column:
    """Build a key from ``doc_id`` and a content hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(*content_cols).alias("content")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    tmp_col = unique_column_name(df, "fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_document_results(
    docs: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``docs`` on ``join_key`` to the ``key`` column of ``results_df``, which must be unique.

    ``build_columns`` receives the matched row as a struct (null if unmatched) and returns the columns to add.
    """
    left_key, right_key, match_col = (
        unique_column_name(docs, name) for name in ("own_key", "found_key", "found")
    )
    lookup_df = results_df.select(
        F.col("key").alias(right_key),
        F.struct(*results_df.drop("key").columns).alias(match_col),
    )
    joined_df = docs.withColumn(left_key, join_key).join(
        lookup_df, F.col(left_key) == F.col(right_key), "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(match_col)))).drop(
        left_key, right_key, match_col
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 16) -> DataFrame:
    """Add a broadcast hint to the materialized ``df`` if its total ``row_bytes`` is within the configured limit."""
    max_bytes = int(df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(64 << 20)))
    return (
        F.broadcast(df)
        if (df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= max_bytes
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
