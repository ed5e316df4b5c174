"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits a skewed join partition automatically, provided that both sides come directly from
a shuffle and the input is large. These helpers cover the two cases where it cannot: joins with an aggregate, and
many-to-many joins where a small input produces a very large output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TILE_ROWS = 128
"""A key with at most this many rows on each side is joined as a single tile."""

_TILES_PER_TASK = 16


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate, or to the result of a join, computed over the same keys.

    Spark sees that ``agg_df`` is already partitioned by the join keys and computes it in the join's stage, which
    disables skew join optimization. ``least(key, key)`` hides that partitioning and forces a separate shuffle. The
    shuffle also gives AQE the actual size of ``agg_df``, so it is broadcast if small.
    """
    key_aliases = {
        key: f"_summary_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    condition = " AND ".join(
        f"`{key}` = least(`{alias}`, `{alias}`)" for key, alias in key_aliases.items()
    )
    return df.join(agg_df.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def mark_matches(df: DataFrame, unique_keys: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean ``flag_col``: whether the row has a match in ``unique_keys``, joining on all of its columns."""
    flagged_df = join_aggregate(
        df, unique_keys.withColumn(flag_col, F.lit(True)), unique_keys.columns, "left"
    )
    return flagged_df.fillna(False, flag_col)


def compute_grid_size(row_count: Column, spark: SparkSession) -> Column:
    """Return the side length of the :func:`tiled_join` grid for a key with ``row_count`` rows.

    The grid is capped at several tiles per shuffle partition, which is enough to distribute any key.
    """
    max_size = math.ceil(
        math.sqrt(_TILES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    return F.least(
        F.coalesce(F.ceil(row_count / TILE_ROWS), F.lit(1)), F.lit(max_size)
    ).cast("int")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted many-to-many inner join that distributes each key's pairs over a square grid of tasks.

    Both sides need a ``tiles`` column with the grid's side length, which must be the same for all rows of a key. Left
    rows are replicated along one grid row and right rows along one grid column, so each pair is produced exactly once.
    """
    salt = F.pmod(F.xxhash64("*"), "tiles").cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    join_keys = [*keys, "_row", "_column"]
    # Set the partition count explicitly. AQE sees only the small input and would otherwise coalesce the tiles.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.withColumn(salt_col, salt)
            .withColumn(replica_col, all_salts)
            .drop("tiles")
            .repartition(num_partitions, *join_keys)
        )

    joined_df = (
        add_salt(left, "_row", "_column")
        .hint("merge")
        .join(add_salt(right, "_column", "_row"), join_keys)
    )
    return joined_df.drop("_row", "_column")
