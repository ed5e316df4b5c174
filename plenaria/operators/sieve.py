"""Prefilter join inputs with a Bloom filter, so that rows that cannot match are not shuffled.

The filter's size is bounded, so it can be broadcast regardless of the number of keys. It has no false negatives, but
its false positive rate grows as it fills up. Rows that pass must therefore still go through the exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import is_true
from plenaria.session import get_max_task_rows
from plenaria.sources.scratch import materialize

_MAX_WORDS = 2**20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


class BloomPrefilter:
    """A Bloom filter over the rows of ``keys``, which should be cheap to read twice."""

    def __init__(self, keys: DataFrame):
        self._types = [field.dataType for field in keys.schema]
        self._n_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word_index, bitmask = self._place(*keys.columns)
        self._words = materialize(
            keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )

    def mark(self, df: DataFrame, flag_col: str, *key_cols: Column | str) -> DataFrame:
        """Add the boolean ``flag_col``, which is false only if the row's key is definitely not in the filter."""
        word_index, bitmask = self._place(*key_cols)
        probed = df.join(F.broadcast(self._words), word_index == F.col("_word"), "left")
        return probed.withColumn(
            flag_col, is_true(F.col("_bits").bitwiseAND(bitmask) == bitmask)
        ).drop("_word", "_bits")

    def split(
        self, df: DataFrame, *key_cols: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        marked = self.mark(df, "_caught", *key_cols)
        return marked.filter("_caught").drop("_caught"), marked.filter(
            "NOT _caught"
        ).drop("_caught")

    def _place(self, *key_cols: Column | str) -> tuple[Column, Column]:
        # Cast to the filter's key types, because equal numbers of different widths hash differently.
        columns = (
            F.col(column) if isinstance(column, str) else column for column in key_cols
        )
        key_hash = F.xxhash64(
            *(
                column.try_cast(data_type)
                for column, data_type in zip(columns, self._types, strict=True)
            )
        )
        positions = (
            F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
            for probe in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return F.shiftrightunsigned(key_hash, 32) % self._n_words, reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )


def should_prefilter(df: DataFrame) -> bool:
    """Return whether ``df`` exceeds the per-task row limit. Below it, shuffling is faster than building a filter."""
    return df.count() > get_max_task_rows(df.sparkSession)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys`` on all columns of ``keys``, possibly with false positives."""
    return (
        BloomPrefilter(materialize(keys)).split(df, *keys.columns)[0]
        if should_prefilter(df)
        else df
    )
