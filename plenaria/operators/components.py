"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the neighbour with the lowest hash. This shrinks any graph, including a long
chain, by a constant factor, so the number of iterations is logarithmic and each is cheaper than the last. Iterations
use only aggregations and plain joins, which lets Spark handle skew from high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.operators.folding import fold_groups
from plenaria.operators.joins import join_aggregate
from plenaria.session import get_max_group_rows
from plenaria.sources.scratch import materialize


def with_component(
    df: DataFrame, id_col: str, links: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``df``: the lowest ``id_col`` value in the row's connected component.

    ``links`` has the ``id_col`` and ``keys`` columns. Ids that match on all ``keys`` are connected. Each is linked
    only to the lowest id in its group, so a group of n ids produces n edges rather than all pairs.
    """
    links = links.select(id_col, *keys).dropna()
    min_ids = (
        links.groupBy(*keys)
        .agg(F.min(id_col).alias("a"), F.max(id_col).alias("last"))
        .filter("a < last")
    )
    edges = join_aggregate(links, min_ids, keys).select("a", F.col(id_col).alias("b"))
    labels = connected_components(edges).toDF(id_col, output_col)
    return df.join(labels, id_col, "left").withColumn(
        output_col, F.coalesce(output_col, id_col)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node that ``edges(a, b)`` connects to another node.

    Each component is labelled with its lowest node id.
    """
    edges = materialize(_canonicalize_edges(edges))
    merge_maps = []
    while edges.count() > get_max_group_rows(edges.sparkSession):
        merge_maps.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_maps)))
        )
        for side in ("a", "b"):
            edges = (
                edges.join(merge_maps[-1].toDF(side, "target"), side)
                .drop(side)
                .withColumnRenamed("target", side)
            )
        edges = materialize(_canonicalize_edges(edges))

    labels = fold_groups(
        edges, [], ["a"], _label_with_union_find, "node long, component long"
    )
    for merge_map in reversed(merge_maps):
        labelled = merge_map.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    labels = materialize(labels)
    if not merge_maps:
        return labels
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return join_aggregate(labels, min_nodes, "component").select(
        "node", F.col("lowest").alias("component")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    min_hash_node = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", hash_node("target")).alias("target")
    )


def _label_with_union_find(edges: Iterator[tuple]) -> Iterator[tuple[int, int]]:
    """Label components by running union-find on the few edges that remain after contraction."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return ((node, find_root(node)) for node in parent)
