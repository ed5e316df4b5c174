"""Set similarity joins. A collection of sets is given as distinct rows of ``set_id, member``.

Sets are never collected into arrays, so a large set is no riskier than many small ones. The real risk is a member of
very many sets, since it alone would pair them all. The exact join therefore excludes a few of each set's most frequent
members during candidate generation and counts them afterwards. The MinHash join falls back to it for hot buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.operators.groups import top_k_per_group
from plenaria.operators.joins import join_aggregate, mark_matches
from plenaria.operators.spreading import repartition_by_size
from plenaria.sources.scratch import materialize

_SIDES = ("a", "b")

# For a member of at most this many sets, generating its pairs is cheaper than looking it up afterwards.
_FREQUENT_THRESHOLD = 32
# Side length of the square tiles that one member's pairs are split into, to distribute them across tasks.
_TILE_SIDE = 256

# With 24 bands of 2 hashes, a pair with similarity 0.5 shares a band with probability 0.999.
_BANDS, _BAND_WIDTH = 24, 2
_NUM_HASHES = _BANDS * _BAND_WIDTH


def find_overlapping_sets(members: DataFrame, min_shared: int) -> DataFrame:
    """Return ``a, b, n_shared, similarity`` for every pair of sets ``a < b`` sharing at least ``min_shared`` members.

    Uses prefix filtering, which is exact: if each set excludes fewer than ``min_shared`` of its most frequent members,
    the rarest member shared by a qualifying pair is in both prefixes.
    """
    members = materialize(members)
    frequent_members = materialize(_find_frequent_members(members, _FREQUENT_THRESHOLD))
    excluded = materialize(
        _top_frequent_members_per_set(members, frequent_members, min_shared - 1)
    )
    prefixes = members.join(excluded, ["set_id", "member"], "left_anti").join(
        frequent_members, "member", "left"
    )
    candidates = (
        _generate_candidate_pairs(prefixes)
        .groupBy(*_SIDES)
        .agg(F.count("*").alias("n_kept"))
    )

    candidates = _join_set_attributes(
        candidates,
        excluded.groupBy("set_id").agg(F.collect_list("member").alias("aside")),
    )
    unchecked_members = F.array_union(
        F.coalesce("aside_a", F.array()), F.coalesce("aside_b", F.array())
    )
    viable_pairs = candidates.filter(
        F.col("n_kept") + F.size(unchecked_members) >= min_shared
    )
    checks = viable_pairs.select(
        *_SIDES, "n_kept", F.explode_outer(unchecked_members).alias("member")
    )
    frequent_memberships = members.join(frequent_members, "member", "left_semi")
    for side in _SIDES:
        checks = mark_matches(
            checks, frequent_memberships.withColumnRenamed("set_id", side), f"in_{side}"
        )
    overlaps = checks.groupBy(*_SIDES).agg(
        (F.max("n_kept") + F.count_if(F.expr("in_a AND in_b"))).alias("n_shared")
    )

    sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    return _join_set_attributes(
        overlaps.filter(F.col("n_shared") >= min_shared), sizes
    ).select(*_SIDES, "n_shared", _jaccard_similarity())


def find_similar_sets(
    members: DataFrame, min_size: int, min_similarity: float
) -> DataFrame:
    """Return ``a, b, similarity`` for nearly every pair of sets ``a < b`` with Jaccard similarity of about 0.5 or more.

    Candidates come from MinHash LSH bands, so a few pairs are missed. Those with a high enough estimated similarity are
    verified exactly, so none below ``min_similarity`` is returned. Signatures cover every member, and a very frequent
    one can fill a bucket by itself, so sets in hot buckets are matched by the exact :func:`find_overlapping_sets`.
    """
    members = materialize(members)
    signatures = materialize(
        _signatures(repartition_by_size(members, "set_id")).filter(
            F.col("size") >= min_size
        )
    )
    band_hash = F.xxhash64(F.slice("signature", "offset", _BAND_WIDTH)).alias("member")
    offsets = F.lit(list(range(1, _NUM_HASHES, _BAND_WIDTH)))
    buckets = signatures.withColumn("offset", F.explode(offsets)).select(
        "set_id", band_hash
    )
    shared_buckets = materialize(
        join_aggregate(buckets, _find_frequent_members(buckets, above=1), "member")
    )
    is_hot = F.col("n_sets") > _TILE_SIDE
    candidates = _generate_candidate_pairs(shared_buckets.filter(~is_hot)).distinct()

    estimated_similarity = (
        F.size(F.array_intersect("signature_a", "signature_b")) / _NUM_HASHES
    )
    has_similar_size = F.least("size_a", "size_b") >= min_similarity * F.greatest(
        "size_a", "size_b"
    )
    viable_pairs = _join_set_attributes(candidates, signatures).filter(
        has_similar_size & (estimated_similarity >= min_similarity / 2)
    )
    shared_members = viable_pairs.join(members.toDF("a", "member"), "a").join(
        members.toDF("b", "member"), ["b", "member"]
    )
    overlaps = shared_members.groupBy(*_SIDES, "size_a", "size_b").agg(
        F.count("*").alias("n_shared")
    )
    scored_pairs = overlaps.select(*_SIDES, _jaccard_similarity())
    if not shared_buckets.filter(is_hot).isEmpty():
        hot_bucket_sets = members.join(
            shared_buckets.filter(is_hot), "set_id", "left_semi"
        )
        min_shared = next(
            count
            for count in range(1, min_size + 1)
            if count / (2 * min_size - count) >= min_similarity
        )
        scored_pairs = scored_pairs.unionByName(
            find_overlapping_sets(hot_bucket_sets, min_shared).drop("n_shared")
        ).distinct()
    return scored_pairs.filter(F.col("similarity") >= min_similarity)


def _signatures(members: DataFrame) -> DataFrame:
    """Return ``set_id, size, signature``. The MinHash signature is the minimum of each hash function over the set."""
    min_hashes_sql = ", ".join(
        f"min(xxhash64(member, {seed}))" for seed in range(_NUM_HASHES)
    )
    return members.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.expr(f"array({min_hashes_sql})").alias("signature"),
    )


def _jaccard_similarity() -> Column:
    return (
        F.col("n_shared") / (F.col("size_a") + F.col("size_b") - F.col("n_shared"))
    ).alias("similarity")


def _find_frequent_members(members: DataFrame, above: int) -> DataFrame:
    return (
        members.groupBy("member")
        .agg(F.count("*").alias("n_sets"))
        .filter(F.col("n_sets") > above)
    )


def _top_frequent_members_per_set(
    members: DataFrame, frequent_members: DataFrame, k: int
) -> DataFrame:
    ranked = top_k_per_group(
        members.join(frequent_members, "member"),
        ["set_id"],
        [F.desc("n_sets"), "member"],
        k,
    )
    return ranked.select("set_id", "member")


def _join_set_attributes(pairs: DataFrame, set_attributes: DataFrame) -> DataFrame:
    """Add the columns of ``set_attributes`` for both sets of each pair, suffixed with ``_a`` and ``_b``."""
    for side in _SIDES:
        renamed = set_attributes.toDF(
            side, *(f"{column}_{side}" for column in set_attributes.columns[1:])
        )
        pairs = join_aggregate(pairs, renamed, side, "left")
    return pairs


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return one row ``a < b`` per member that two sets share. ``n_sets`` is the member's frequency, null if rare."""
    n_tiles = F.coalesce(F.ceil(F.col("n_sets") / _TILE_SIDE), F.lit(1)).cast("int")
    assigned_tile = F.pmod(F.hash("set_id"), n_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    replicated = members.select("member", "set_id", assigned_tile, all_tiles)
    left = replicated.toDF("member", "a", "row", "column")
    right = replicated.toDF("member", "b", "column", "row")
    return (
        left.hint("merge")
        .join(right, ["member", "row", "column"])
        .filter("a < b")
        .select(*_SIDES)
    )
