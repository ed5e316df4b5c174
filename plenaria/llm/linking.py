"""Link matching members of each group into connected components, without enumerating all pairs.

Each task runs a graph traversal that compares only against unvisited members, so n near-duplicates take about n
comparisons and produce n - 1 edges. A group too large for one task is hash-partitioned into blocks, and its most
central member (the pivot) is replicated to every block. This links a large cluster of duplicates in one pass. Members
left unlinked to the pivot are then compared against every block, one block pair (tile) at a time, so no connection is
missed. That cost is proportional to the number of unlinked members times the group size, so a group with many of them
is split into finer groups instead, provided the caller supplies a regrouping that never separates a matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.llm.columns import indices
from plenaria.llm.minhash import MatchFn
from plenaria.operators.joins import mark_matches
from plenaria.sources.scratch import materialize

BLOCK_LIMIT_KEY = "spark.plenaria.maxBlockRows"

# For block sizing, a member counts as one row per this many bytes of payload, with a minimum of one.
_ROW_BYTES = 8192
_MAX_LOOSE_BLOCKS = 8

Matcher = Callable[[pa.RecordBatch], MatchFn]


def link_matches_within_groups(
    members: DataFrame,
    matcher: Matcher,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``a, b`` that form the same connected components as all pairwise matches within groups.

    ``members`` has ``group``, ``id``, ``centrality`` and the binary columns that ``matcher`` needs, and is scanned
    several times. ``regroup`` receives the members of groups with too many unlinked members and assigns new groups.
    """
    payload_cols = members.drop("group", "id", "centrality").columns
    max_block_rows = int(members.sparkSession.conf.get(BLOCK_LIMIT_KEY, "1024"))
    weight = F.greatest(
        F.ceil(sum(F.length(name) for name in payload_cols) / _ROW_BYTES), F.lit(1)
    )

    def count_blocks(weights: Column) -> Column:
        return F.least(F.ceil(F.sum(weights) / max_block_rows), F.count(weights)).cast(
            "int"
        )

    def assign_block(num_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), num_blocks_col).cast("int")

    def find_edges(
        df: DataFrame, tiles: Column, in_pivot_component: Column
    ) -> DataFrame:
        root = F.when(in_pivot_component, F.col("pivot")).otherwise(F.col("id"))
        tiled_df = df.select(
            F.explode(tiles).alias("tile"),
            in_pivot_component.alias("leads"),
            root.alias("root"),
            *payload_cols,
        )
        sorted_df = (
            tiled_df.repartition("tile")
            .sortWithinPartitions("tile", F.desc("leads"), "root")
            .drop("leads")
        )
        return sorted_df.mapInArrow(
            lambda batches: _match_within_tiles(batches, matcher), "a long, b long"
        )

    pivot = F.max_by("id", F.struct("centrality", "id")).alias("pivot")
    oversized_groups = materialize(
        members.groupBy("group")
        .agg(count_blocks(weight).alias("blocks"), pivot)
        .filter("blocks > 1")
    )
    is_pivot = F.col("id").eqNullSafe(F.col("pivot"))
    assigned_blocks = F.when(is_pivot, indices(F.col("blocks"))).otherwise(
        F.array(assign_block("blocks"))
    )
    tiles = F.transform(assigned_blocks, lambda block: F.xxhash64("group", block))
    edges = materialize(
        find_edges(
            members.join(oversized_groups, "group", "left"), tiles, is_pivot
        ).distinct()
    )
    if oversized_groups.isEmpty():
        return edges

    flagged_members = mark_matches(
        members.join(oversized_groups, "group"), edges.toDF("pivot", "id"), "reached"
    )
    is_linked = F.col("reached") | is_pivot
    block_counts = flagged_members.groupBy("group").agg(
        count_blocks(F.when(~is_linked, weight)).alias("loose"),
        count_blocks(F.when(is_linked, weight)).alias("joined"),
    )
    unlinked_blocks = F.col("loose")
    linked_blocks = F.col("joined")
    block_counts = materialize(block_counts.filter(unlinked_blocks > 0))
    if (
        regroup
        and not (
            groups_to_split := block_counts.filter(unlinked_blocks > _MAX_LOOSE_BLOCKS)
        ).isEmpty()
    ):
        edges = edges.union(
            link_matches_within_groups(
                regroup(members.join(groups_to_split, "group", "left_semi")), matcher
            )
        )
        block_counts = block_counts.filter(unlinked_blocks <= _MAX_LOOSE_BLOCKS)
    if block_counts.isEmpty():
        return edges
    block_id = F.when(is_linked, unlinked_blocks + assign_block("joined")).otherwise(
        assign_block("loose")
    )
    other_blocks = F.array_remove(
        indices(
            F.when(is_linked, unlinked_blocks).otherwise(
                unlinked_blocks + linked_blocks
            )
        ),
        block_id,
    )
    tiles = F.transform(
        other_blocks,
        lambda other: F.xxhash64(
            "group", F.least(block_id, other), F.greatest(block_id, other)
        ),
    )
    return edges.union(
        find_edges(flagged_members.join(block_counts, "group"), tiles, is_linked)
    )


def _match_within_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        match = matcher(batch)
        roots = batch["root"].to_numpy()
        tiles = batch["tile"].to_numpy()
        component_ids = roots.copy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(batch)]
        ):
            unvisited = np.arange(start, stop)
            while len(unvisited) > 1:
                root = roots[unvisited[0]]
                has_same_root = roots[unvisited] == root
                frontier = unvisited[has_same_root].tolist()
                unvisited = unvisited[~has_same_root]
                while frontier and len(unvisited):
                    is_match = match(frontier.pop(), unvisited)
                    component_ids[unvisited[is_match]] = root
                    frontier += unvisited[is_match].tolist()
                    unvisited = unvisited[~is_match]
        yield pa.record_batch(
            {
                "a": component_ids[component_ids != roots],
                "b": roots[component_ids != roots],
            }
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        if last_tile_start := np.searchsorted(tiles, tiles[-1]):
            yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending
