"""Repartition by key, choosing the number of partitions from the row count.

Adaptive query execution sizes partitions by compressed bytes. Rows with only a few id columns compress so well that
one task gets millions. If most keys are distinct, it then builds a hash table of that size for every aggregate, both
before and after the shuffle. Repartitioning by row count first needs only one small hash table, and all later
aggregates, windows and joins on the same key reuse that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.session import get_max_task_rows

Repartitioner = Callable[[DataFrame], DataFrame]

_SAMPLE_ROWS_PER_TASK = 100
_TASKS_PER_CORE = 4


def plan_repartition(like: DataFrame, *keys: str) -> Repartitioner | None:
    """Return a repartitioner for data with the row count and key skew of ``like``, which should be cheap to read twice.

    Returns ``None`` if the rows fit in one task, or if a hot key would cause a straggler. Such data is better left to
    Spark, which partially aggregates a hot key before a shuffle and splits it in a skew join.
    """
    spark = like.sparkSession
    max_task_rows = get_max_task_rows(spark)
    cores = spark.sparkContext.defaultParallelism
    fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / max_task_rows)
    # Unsampled rows are counted under a null key, so one pass gives both the total and the hottest key's estimated size.
    counts = (
        like.select(F.when(F.rand(0) < fraction, F.xxhash64(*keys)).alias("key"))
        .groupBy("key")
        .count()
    )
    sampled_count = F.when(F.isnotnull("key"), F.col("count"))
    n_rows, hot_key_rows = counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max(sampled_count)) / fraction
    ).first()
    if n_rows <= max_task_rows or hot_key_rows > max(
        max_task_rows, n_rows / (_TASKS_PER_CORE * cores)
    ):
        return None
    n_partitions = cores * math.ceil(n_rows / (max_task_rows * cores))
    return lambda df: df.repartition(n_partitions, *keys)


def repartition_by_size(
    df: DataFrame, *keys: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` using :func:`plan_repartition`. Pass ``like`` as a proxy if ``df`` is expensive to count."""
    repartitioner = plan_repartition(df if like is None else like, *keys)
    return repartitioner(df) if repartitioner else df
