"""Skew detection, ranking and deduplication for groups whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenaria.session import get_max_group_rows
from plenaria.sources.scratch import materialize


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and skewed groups. The latter is ``None`` if there are none.

    Keys must not be null. Group sizes are counted eagerly, so ``df`` should be cheap to read twice.
    """
    max_rows = max_rows or get_max_group_rows(df.sparkSession)
    if not keys:
        return (df, None) if df.count() <= max_rows else (df.limit(0), df)
    return split_by_hot_keys(df, find_hot_keys(df, keys, max_rows))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame | None:
    """Return the ``keys`` of groups that are too large for one task, or ``None`` if there are none."""
    max_rows = max_rows or get_max_group_rows(df.sparkSession)
    hot_keys = df.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` like :func:`split_skewed_groups`, using a precomputed result of :func:`find_hot_keys`."""
    if hot_keys is None:
        return df, None
    return df.join(hot_keys, hot_keys.columns, "left_anti"), df.join(
        hot_keys, hot_keys.columns, "left_semi"
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream. There is no watermark, so duplicates are caught however late they arrive.

    Spark shuffles every duplicate of a row to the task that holds its state, and streams have no stateless
    aggregation. Each Arrow batch is therefore deduplicated first, so few duplicates of a hot row reach the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``place``.

    For ``k`` up to 1,000, Spark limits every group to ``k`` rows per task before the shuffle, so a skewed group is
    never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
