"""A blocked Bloom filter stored as a DataFrame, so it can be built and probed in parallel at any size.

Each key hashes to one block of four 64-bit words and sets two bits in each word. At 20 keys per block, the filter takes
about two bytes per key and has a false positive rate of about 0.5%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, any_of
from plenaria.sources.scratch import materialize

_WORD_COLUMNS = ("word0", "word1", "word2", "word3")
_KEYS_PER_BLOCK = 20


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter from the rows of ``keys``, which may contain duplicates.

    Returns ``n_blocks, block`` and the word columns for each non-empty block.
    """
    hashed = materialize(keys.select(F.xxhash64(*keys.columns).alias("_hash")))
    n_blocks = (
        hashed.agg(F.approx_count_distinct("_hash")).first()[0] // _KEYS_PER_BLOCK + 1
    )
    n_blocks_col = F.lit(n_blocks).cast("long")
    blocks = hashed.groupBy(
        n_blocks_col.alias("n_blocks"), F.pmod("_hash", n_blocks_col).alias("block")
    )
    return blocks.agg(
        *(F.bit_or(mask).alias(word) for word, mask in _bit_masks().items())
    )


def mark_maybe_contained(
    df: DataFrame, keys: Sequence[str], bloom: DataFrame, flag_col: str
) -> DataFrame:
    """Add the boolean ``flag_col``: false if the row's ``keys`` are definitely not in the filter or any is null."""
    first_block = bloom.select("n_blocks").first()
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    with_block = hashed.withColumn(
        "block", F.pmod("_hash", F.lit(first_block.n_blocks if first_block else 1))
    )
    has_unset_bit = any_of(
        F.zeroifnull(word).bitwiseAND(mask) != mask
        for word, mask in _bit_masks().items()
    )
    return with_block.join(bloom, "block", "left").select(
        *df.columns, (all_not_null(*keys) & ~has_unset_bit).alias(flag_col)
    )


def _bit_masks() -> dict[str, Column]:
    """Return a two-bit mask per word, derived from a second hash so that it is independent of the block index."""
    second_hash = F.xxhash64("_hash")

    def bit_mask(bit_index: int) -> Column:
        position = F.shiftright(second_hash, 6 * bit_index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * index).bitwiseOR(bit_mask(2 * index + 1))
        for index, word in enumerate(_WORD_COLUMNS)
    }
