"""Helpers for processing whole texts on executors as flat Arrow and NumPy arrays, in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20

Tool = TypeVar("Tool")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    ``codes`` holds indices into ``distinct``, concatenated in text order. ``counts`` holds each text's word count.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    counts = segment_sums(is_non_empty, pc.list_value_length(token_lists).to_numpy())
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    _, bounds, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(bounds, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`to_utf8_buffer`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``. Empty segments sum to 0."""
    totals = np.zeros(
        len(lengths), np.float64 if values.dtype.kind == "f" else np.int64
    )
    totals[lengths > 0] = np.add.reduceat(
        values, offsets(lengths)[:-1][lengths > 0], dtype=totals.dtype
    )
    return totals


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into evenly sized ``(start, stop)`` chunks, each exceeding ``limit`` by at most its last item."""
    if not len(sizes):
        return ()
    bounds = offsets(sizes)
    total = int(bounds[-1]) + 1
    chunk_ids = bounds[:-1] * -(-total // limit) // total
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into chunks of up to roughly ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[start:stop]
            for start, stop in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), limit
            )
        )


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of the non-null column ``text`` in an Arrow UDF. No other column leaves the JVM."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in split_by_size(
                pc.binary_length(texts).to_numpy(), CHUNK_BYTES // 2
            ):
                yield func(texts[start:stop])
                release_memory()

    # Spark would evaluate a deterministic UDF twice: once for a filter on its result and again for the projection.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def cache_per_worker(
    spark: SparkSession, model_bytes: bytes, loader: Callable[[bytes], Tool]
) -> Callable[[], Tool]:
    """Broadcast ``model_bytes`` and return a getter that calls ``loader`` once per Python worker and caches it."""
    model_broadcast = spark.sparkContext.broadcast({"model": model_bytes})

    def get_or_load() -> Tool:
        cache = model_broadcast.value
        if "tool" not in cache:
            cache["tool"] = loader(cache["model"])
        return cache["tool"]

    return get_or_load
