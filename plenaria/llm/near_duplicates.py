"""Detect near-duplicate documents with b-bit MinHash and locality-sensitive hashing (LSH).

1. Sketch every text and deduplicate identical shingle sets, so that exact duplicates add no further cost.
2. Treat sets that share an LSH band as candidates, and cluster them by their packed signatures (a few dozen bytes each).
3. Recompute shingles for the clustered texts only, and shuffle each full set to its cluster to verify the matches.
4. Compute connected components over the verified matches and the exact duplicates.

:mod:`plenaria.llm.linking` searches buckets and clusters of any size exhaustively, without materializing all pairs.
Both can be skewed: a widely quoted passage can fill a bucket with otherwise dissimilar texts, and a page template can
fill a cluster with texts just below the threshold. Such groups are split on each text's rarest shingles (prefix
filtering), which never separates a pair that meets the threshold.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import map_texts
from plenaria.llm.columns import (
    broadcast_if_small,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from plenaria.llm.linking import link_matches_within_groups
from plenaria.llm.minhash import MinHasher
from plenaria.operators.components import connected_components
from plenaria.operators.joins import join_aggregate
from plenaria.sources.scratch import materialize


def find_near_duplicates(docs: DataFrame, hasher: MinHasher | None = None) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Each text is represented by its set of shingles (five words by default), after splitting on ASCII whitespace and
    lowercasing A to Z. Long texts are never truncated, and a text shorter than one shingle forms a single shingle. Two
    documents match if the Jaccard similarity of their sets is at least the threshold of ``hasher`` (0.8 by default).
    ``component_id`` is the lowest id in the connected component of matches, and only that document is ``kept``.

    Null, empty and blank texts never match. Neither does a row with a null id, which is kept and has no component.
    Rows that share an id, identical or not, are treated as one document that can match through any of its texts.
    """
    hasher = hasher or MinHasher()
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    sketch_schema = (
        "n_shingles long, fingerprint binary, signature binary, bands array<long>"
    )
    sketches = materialize(
        with_struct_fields(
            texts, map_texts(F.col("text"), hasher.sketch, sketch_schema)
        ).drop("text")
    )

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = [F.first(name).alias(name) for name in ("signature", "bands")]
    unique_sets = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), *sketch_aggs
        )
    )
    exact_edges = valid_sketches.join(unique_sets, "fingerprint").select(
        F.col("id").alias("a"), F.col("doc_id").alias("b")
    )
    components = connected_components(
        exact_edges.union(
            _verify_candidates(texts, _find_lsh_candidates(unique_sets), hasher)
        )
    )

    labelled = sketches.join(components.toDF("doc_id", "component"), "doc_id", "left")
    component_id = F.coalesce("component", "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, hasher: MinHasher | None = None) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, unchanged and deduplicated by ``doc_id``.

    When several rows share an id, the row with the lowest text hash is kept.
    """
    results = find_near_duplicates(docs, hasher).dropna(subset="doc_id")
    join_key = unique_column_name(docs, "listed_id")
    id_counts = results.groupBy(F.col("doc_id").alias(join_key), "kept").count()
    flagged_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    join_condition = F.col("doc_id") == F.col(join_key)
    unique_docs = docs.join(
        broadcast_if_small(flagged_ids.select(join_key)), join_condition, "left_anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select(join_key)
    if duplicate_ids.isEmpty():
        return unique_docs
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    return unique_docs.union(
        docs.join(duplicate_ids, join_condition, "left_semi")
        .groupBy("doc_id")
        .agg(min_hash_row)
        .select("row.*")
    )


def select_prefix_shingles(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return ``id, group`` such that any two rows of ``texts(id, text)`` that meet the threshold t share a group.

    This is prefix filtering (Xiao et al., 2008). With shingles sorted by ascending frequency, the first one that such a
    pair shares is preceded by at most a fraction 1 - t of the larger set and (1 - t) / (1 + t) of the smaller. A shingle
    therefore forms a group only if it falls within that shorter prefix of some set. Texts that are similar only because
    of a shared template, and are below the threshold, end up in no group.
    """
    shingle = F.explode(
        map_texts(F.col("text"), hasher.list_shingles, "array<long>")
    ).alias("group")
    occurrences = materialize(
        texts.select("id", F.xxhash64("text").alias("content"), shingle)
    )
    by_text = join_aggregate(
        occurrences, occurrences.groupBy("group").count(), "group"
    ).groupBy("id", "content")
    ranked = by_text.agg(
        F.sort_array(F.collect_set(F.struct("count", "group"))).alias("ranked")
    )

    def prefix_length(ratio: Fraction) -> Column:
        return F.expr(
            f"int(bigint(size(ranked)) * {ratio.numerator} div {ratio.denominator}) + 1"
        )

    max_distance = 1 - hasher.threshold
    prefixes = ranked.select(
        "id",
        prefix_length(max_distance / (1 + hasher.threshold)).alias("early"),
        F.slice("ranked", 1, prefix_length(max_distance)).alias("prefix"),
    )
    postings = prefixes.select("id", "early", F.posexplode("prefix")).filter(
        "col.count > 1"
    )
    postings = materialize(
        postings.select("id", "col.group", F.expr("pos < early AS is_early"))
    )
    return join_aggregate(
        postings.drop("is_early"),
        postings.filter("is_early").select("group").distinct(),
        "group",
    )


def _find_lsh_candidates(unique_sets: DataFrame) -> DataFrame:
    """Return ``id, groups, centrality, signature`` for the sets that share an LSH band.

    ``centrality`` is the total size of a set's shared buckets.
    """
    bands = unique_sets.select("id", F.explode("bands").alias("group"))
    buckets = bands.groupBy("group").count().filter("count > 1")
    candidates = join_aggregate(bands, buckets, "group").groupBy("id")
    candidates = candidates.agg(
        F.collect_set("group").alias("groups"), F.sum("count").alias("centrality")
    )
    return materialize(candidates.join(unique_sets.select("id", "signature"), "id"))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    def split_buckets(members: DataFrame) -> DataFrame:
        distinct_members = materialize(members.drop("group").distinct())
        return materialize(
            select_prefix_shingles(
                _select_texts_by_id(distinct_members, texts), hasher
            ).join(distinct_members, "id")
        )

    def split_clusters(members: DataFrame) -> DataFrame:
        """Regroup by connected component of prefix shingles, as full sets are too large to replicate per shingle."""
        postings = materialize(
            select_prefix_shingles(_select_texts_by_id(members, texts), hasher)
        )
        min_ids = postings.groupBy("group").agg(F.min("id").alias("a"))
        components = connected_components(
            join_aggregate(postings, min_ids, "group").select(
                "a", F.col("id").alias("b")
            )
        )
        return materialize(
            members.drop("group").join(components.toDF("id", "group"), "id")
        )

    members = candidates.withColumn("group", F.explode("groups")).drop("groups")
    clusters = connected_components(
        link_matches_within_groups(members, hasher.plausible, split_buckets)
    ).toDF("id", "group")
    shingle_struct = map_texts(
        F.col("text"), hasher.spell_out, "signature binary, shingles binary"
    )
    cluster_members = (
        with_struct_fields(_select_texts_by_id(clusters, texts), shingle_struct)
        .drop("text")
        .join(clusters, "id")
    )
    cluster_members = materialize(
        cluster_members.join(candidates.select("id", "centrality"), "id")
    )
    return link_matches_within_groups(cluster_members, hasher.confirmed, split_clusters)


def _select_texts_by_id(ids: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.toDF("id", "text").join(
        broadcast_if_small(ids.select("id")), "id", "left_semi"
    )
