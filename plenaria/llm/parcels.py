"""Pack small rows into ``bucket, rows`` records, a few hundred rows per array, to reduce shuffle overhead.

Spark spends a few microseconds on each shuffled row, which far exceeds the cost of processing a word and a count.
Spark still partitions, sorts and spills the packed records, and tasks unpack them as Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_ROWS_PER_PACKED_BATCH = 256
_MERGE_ROWS = 1 << 20


def pack_by_bucket(
    rows: pa.RecordBatch, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Partition ``rows`` into ``num_buckets`` buckets by ``hashes`` and pack each bucket's rows into arrays."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int32)
    is_batch_start = np.diff(bucket_ids, prepend=-1) > 0
    is_batch_start[::_ROWS_PER_PACKED_BATCH] = True
    packed_rows = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_batch_start), len(rows)),
        rows.take(order).to_struct_array(),
    )
    return pa.record_batch({"bucket": bucket_ids[is_batch_start], "rows": packed_rows})


def unpack_rows(packed_rows: pa.Array) -> pa.RecordBatch:
    """Flatten a column of packed rows into a record batch. Null entries contribute no rows."""
    return pa.RecordBatch.from_struct_array(packed_rows.flatten())


def sum_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], partial: bool = False
) -> Iterator[pa.RecordBatch]:
    """Group by ``keys`` and sum all other columns. With ``partial``, memory is bounded but a key may be repeated."""

    def merge() -> pa.RecordBatch:
        value_columns = [name for name in buffered[0].schema.names if name not in keys]
        grouped = pa.Table.from_batches(buffered).group_by(keys, use_threads=False)
        summed = grouped.aggregate(
            [(name, "sum") for name in value_columns]
        ).rename_columns([*keys, *value_columns])
        return pa.concat_batches(summed.to_batches())

    buffered, merge_threshold = [], _MERGE_ROWS
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) > merge_threshold:
            buffered = [merge()]
            if partial and len(buffered[0]) > merge_threshold // 2:
                yield buffered.pop()
            merge_threshold = max(merge_threshold, 2 * sum(map(len, buffered)))
    if buffered:
        yield merge()
