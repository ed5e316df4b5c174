"""Match strings at edit distance 1 without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.operators.joins import join_aggregate


def find_single_edit_pairs(
    df: DataFrame, keys: Sequence[str], text_col: str, other_col: str
) -> DataFrame:
    """Return string pairs ``text_col < other_col`` with equal ``keys``, one insertion, deletion or substitution apart.

    ``df`` must be distinct on ``keys`` and ``text_col``. Two such strings share the prefix before the edit and the
    suffix after it. Each string is therefore split at every gap and around every character, and the hash of each split
    is the join key. However many strings have the same keys, a split is shared by at most one per alphabet character.
    """
    shared_keys = df.groupBy(*keys).count().filter("count > 1")
    candidates = join_aggregate(
        df.select(*keys, text_col), shared_keys, keys, "left_semi"
    )
    split_points = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), 2 * F.length(text_col)))
    )
    prefix = F.left(text_col, F.shiftright("cut", 1))
    suffix = F.substr(text_col, F.shiftright(F.col("cut") + 1, 1) + 1)
    splits = split_points.select(
        F.xxhash64(*keys, prefix, suffix).alias("split"),
        F.xxhash64(*keys, text_col).alias("text_id"),
    )

    # Only hashes go through the large self-join. The strings are joined back afterwards to verify the edit distance.
    split_matches = splits.hint("merge").join(splits.toDF("split", "other_id"), "split")
    id_pairs = split_matches.filter("text_id <> other_id").drop("split").distinct()
    left_df = candidates.withColumn("text_id", F.xxhash64(*keys, text_col))
    right_df = left_df.withColumnsRenamed({"text_id": "other_id", text_col: other_col})
    pairs = (
        id_pairs.join(left_df, "text_id")
        .join(right_df, ["other_id", *keys])
        .filter(F.col(text_col) < F.col(other_col))
    )
    return pairs.filter(F.levenshtein(text_col, other_col, 1) == 1).select(
        *keys, text_col, other_col
    )
