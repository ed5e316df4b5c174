"""Shuffle a corpus into stratified shards that each have the same mixture of sources.

Rows are ranked within each source by a seeded hash. A row of rank r out of n gets the fractional position
(r + offset) / n, which spreads every source evenly from 0 to 1. All rows are then sorted by that fraction and split
into equal shards. The offset is random per source; with a shared offset, thousands of small sources would cluster in
the middle.

Both rankings use blockwise running counts over two narrow columns, so a source of any size is distributed across all
tasks. The text column is shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenaria.llm.columns import unique_column_name, get_shuffle_partitions
from plenaria.operators.joins import join_aggregate
from plenaria.operators.running import count_before, with_blockwise_running_aggregates
from plenaria.sources.scratch import materialize

_BLOCKS_PER_TASK = 8
_RANDOM_BITS = 52


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, source: Column | str = "source"
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive position within its shard, to ``docs``.

    Shard sizes differ by at most one row, and each source is spread evenly across shards and across the slots in each.
    The result depends on the rows and ``seed``, not on the input partitioning. Null sources are treated as one source.
    Duplicate rows and rows with a null or duplicate id each get their own slot, with ties broken by text. Otherwise the
    text has no effect, even if null, empty or long. If there are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    stratum = F.array(source)
    doc_hash = _seeded_hash(seed, "doc_id")
    slots = _assign_shard_slots(
        docs.select(stratum.alias("stratum"), doc_hash.alias("draw")), num_shards, seed
    )

    # A row's scaled hash is close to its fractional position, so partitioning by hash range gives each task few shards
    # to write.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_col, key_col, row_num_col, assignment_col = (
        unique_column_name(docs, name) for name in ("lane", "key", "copy", "place")
    )

    def with_join_keys(
        df: DataFrame, stratum: Column, doc_hash: Column, *tiebreakers: str
    ) -> DataFrame:
        keyed = df.withColumn(
            key_col, F.struct(doc_hash.alias("draw"), stratum.alias("stratum"))
        )
        partitioned = keyed.withColumn(
            partition_col,
            F.floor(_to_unit_interval(doc_hash) * num_partitions).cast("int"),
        ).repartitionById(num_partitions, partition_col)
        return partitioned.withColumn(
            row_num_col,
            F.row_number().over(
                Window.partitionBy(partition_col, key_col).orderBy(*tiebreakers)
            ),
        )

    slots = with_join_keys(slots, F.col("stratum"), F.col("draw"), "shard", "slot")
    slots = slots.select(
        partition_col,
        key_col,
        row_num_col,
        F.struct("shard", "slot").alias(assignment_col),
    )
    joined = with_join_keys(docs, stratum, doc_hash, "doc_id", "text").join(
        slots.hint("merge"), [partition_col, key_col, row_num_col]
    )
    return joined.withColumns(
        {name: F.col(assignment_col)[name] for name in ("shard", "slot")}
    ).drop(partition_col, key_col, row_num_col, assignment_col)


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    source: Column | str = "source",
) -> DataFrame:
    """Write the result of :func:`assign_shards` to the new folder ``path`` and return the written data.

    Files are laid out as ``shard=<n>/*.parquet``, each sorted by ``slot``. A large shard spans many files, whose slot
    ranges overlap at the boundaries.
    """
    sharded = assign_shards(docs, num_shards, seed, source)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _assign_shard_slots(hashes: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``hashes(stratum, draw)``."""
    num_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(hashes.sparkSession)
    stratum_sizes = materialize(
        hashes.groupBy("stratum").agg(F.count("*").alias("size"))
    )
    total_rows = stratum_sizes.agg(F.sum("size")).first()[0] or 1

    hash_order = [F.floor(_to_unit_interval(F.col("draw")) * num_blocks), F.col("draw")]
    ranked = join_aggregate(
        with_blockwise_running_aggregates(
            hashes, ["stratum"], hash_order, rank=count_before()
        ),
        stratum_sizes,
        "stratum",
    )
    fraction = (
        F.col("rank") + _to_unit_interval(_seeded_hash(seed, "stratum"))
    ) / F.col("size")
    with_fraction = materialize(
        ranked.select("stratum", "draw", fraction.alias("fraction"))
    )

    fraction_order = [
        F.floor(F.col("fraction") * num_blocks),
        F.struct("fraction", "stratum"),
    ]
    ordered = with_blockwise_running_aggregates(
        with_fraction, [], fraction_order, position=count_before()
    )
    sharded = ordered.withColumn(
        "shard", F.expr(f"int(position * {num_shards} div {total_rows})")
    )
    shard_start = f"(bigint(shard) * {total_rows} + {num_shards - 1}) div {num_shards}"
    return sharded.select(
        "stratum", "draw", "shard", F.expr(f"position - {shard_start}").alias("slot")
    )


def _seeded_hash(seed: int, column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 64 - _RANDOM_BITS)


def _to_unit_interval(hash_value: Column) -> Column:
    """Scale a seeded hash to [0, 1)."""
    return hash_value / float(1 << _RANDOM_BITS)
