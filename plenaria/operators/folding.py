"""Stateful, ordered processing of each group, for results that depend on earlier results.

A window function cannot express "accept a row unless it conflicts with an earlier *accepted* row". Spark shuffles and
sorts the groups, spilling as needed, and streams them through Python in Arrow batches, so a task holds only one batch
and the state of one group. Callers must keep groups small by aggregating or splitting them first.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000

FoldFn = Callable[[Iterator[tuple]], Iterable[tuple]]


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    fold_fn: FoldFn,
    schema: str,
) -> DataFrame:
    """Apply ``fold_fn`` to each group's rows, sorted by ``order_by`` with nulls first, and return the tuples it yields.

    Rows are passed as named tuples. Input and output dates are days since the Unix epoch. With no ``keys``, all rows
    form a single group, so the caller must check the row count first.
    """
    columns = [*keys, *(column for column in df.columns if column not in keys)]
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    num_keys = len(keys)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_cls = namedtuple("Record", columns)
        records = (
            row
            for batch in batches
            for row in map(record_cls, *map(_to_python_list, batch.columns))
        )
        results = (
            result
            for _, group in groupby(records, lambda row: row[:num_keys])
            for result in fold_fn(group)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    shuffled_df = df.repartition(*keys) if keys else df.repartition(1)
    return (
        shuffled_df.sortWithinPartitions(*keys, *order_by)
        .select(*columns)
        .mapInArrow(fold_partition, output_schema)
    )


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list through NumPy, which is ten times as fast as ``to_pylist``."""
    if pa.types.is_date32(column.type):
        column = column.cast(pa.int32())
    if column.null_count and pa.types.is_integer(column.type):
        return np.ma.array(column.fill_null(0), mask=column.is_null()).tolist()
    return column.to_numpy(zero_copy_only=False).tolist()
