"""Key-range data skipping, so that a small batch reads only the relevant part of a large stored table.

The table is written in key order, so Parquet's min/max statistics show which files, row groups and pages can contain
an id. The batch's ids are summarised as a few range predicates, which Spark pushes down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.schema import ID

_MAX_RANGES = 64


def cluster_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ``df`` by ``keys`` for writing. Trailing key columns distribute a skewed leading key over several tasks."""
    return df.orderBy(*keys)


def build_key_range_filter(batch_df: DataFrame, id_col: str) -> Column:
    """Build a range predicate on ``id_col`` that matches all its values in ``batch_df``, which should be cheap to read.

    Each task covers its ids with a few ranges that exclude the widest gaps, and the driver merges those ranges in the
    same way. If the column is not of the id type, the predicate is always true.
    """
    if batch_df.schema[id_col].dataType != ID:
        return F.lit(True)

    def compute_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lows = highs = np.empty(0, np.int64)
        for ids in (batch[id_col].to_numpy() for batch in batches):
            lows, highs = _merge_ranges(np.append(lows, ids), np.append(highs, ids))
        yield pa.record_batch({"low": lows, "high": highs})

    ranges = (
        batch_df.select(id_col)
        .dropna()
        .mapInArrow(compute_ranges, "low long, high long")
        .collect()
    )
    return F.expr(
        _build_range_predicate(
            id_col,
            list(zip(*_merge_ranges(*np.array(ranges, np.int64).reshape(-1, 2).T))),
        )
    )


def _merge_ranges(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lows, highs = np.sort(lows), np.sort(highs)
    gaps = lows[1:].astype(float) - highs[:-1]
    split_indices = np.sort(np.argsort(-gaps)[: _MAX_RANGES - 1])
    split_indices = split_indices[gaps[split_indices] > 1]
    return np.append(lows[:1], lows[split_indices + 1]), np.append(
        highs[split_indices], highs[-1:]
    )


def _build_range_predicate(id_col: str, ranges: list[tuple[int, int]]) -> str:
    """Combine the ranges into a balanced ``OR`` tree, which the optimizer traverses much faster than a linear chain."""
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return f"({_build_range_predicate(id_col, ranges[:mid])} OR {_build_range_predicate(id_col, ranges[mid:])})"
    return (
        f"({id_col} >= {ranges[0][0]} AND {id_col} <= {ranges[0][1]})"
        if ranges
        else "false"
    )
