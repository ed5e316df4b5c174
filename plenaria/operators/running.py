"""Running sums, maxima and row numbers per key, without sorting a hot key in one task.

The sort order is given as *levels*, coarsest first, such as day, time of day and id. A skewed group is split into
blocks by all levels but the last. Each block runs its own window and merges in the aggregate of the preceding blocks,
which is computed recursively one level up. No window partition then has more rows than one level has distinct values.
Keys and levels must not be null, and together they must uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null
from plenaria.operators.groups import split_skewed_groups
from plenaria.session import get_max_serial_rows
from plenaria.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A value to aggregate over the preceding rows of a group, and how to merge two partial results."""

    value: Column
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value.cast("long"),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def count_before() -> RunningAggregate:
    """Return the count of preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum of ``value`` over preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def id_bucket_levels(column: str) -> list[Column]:
    """Return ascending sort levels for a 64-bit id. Each has at most 2^22 values per block for any id distribution."""
    return [F.shiftright(column, 42), F.shiftright(column, 20), F.col(column)]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate. Groups are counted first, and only skewed ones are split into blocks."""
    regular, skewed = split_skewed_groups(rows, keys)
    result = _aggregate_preceding_rows(
        _with_aggregate_inputs(regular, aggregates), keys, levels, aggregates
    )
    return (
        result
        if skewed is None
        else result.unionByName(
            with_blockwise_running_aggregates(skewed, keys, levels, **aggregates)
        )
    )


def with_blockwise_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but treat every group as skewed. Intended for low-cardinality keys."""
    level_cols = {f"_level{depth}": level for depth, level in enumerate(levels)}
    # The joins would infer this filter on some branches only. Applying it to all lets them reuse the input's shuffle.
    with_levels = rows.withColumns(level_cols).filter(all_not_null(*keys, *level_cols))
    return _aggregate_in_blocks(
        _with_aggregate_inputs(with_levels, aggregates),
        keys,
        list(level_cols),
        aggregates,
    ).drop(*level_cols)


def find_first_id_over_limit(
    rows: DataFrame, keys: Sequence[str], order_col: str, limit: int
) -> int | None:
    """Return the lowest ``order_col`` id at which any group exceeds ``limit`` rows, or ``None`` if none does."""
    _, skewed = split_skewed_groups(rows.select(*keys, order_col), keys, limit)
    if skewed is None:
        return None
    numbered = with_blockwise_running_aggregates(
        skewed.distinct(), keys, id_bucket_levels(order_col), earlier=count_before()
    )
    return numbered.filter(F.col("earlier") >= limit).agg(F.min(order_col)).first()[0]


def iter_group_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str = "seq",
    limit: int | None = None,
) -> Iterator[DataFrame]:
    """Yield successive slices in ``order_col`` order, each with at most ``limit`` rows per group.

    ``limit`` defaults to the number of rows that one task can process sequentially. The rows are numbered and
    materialized once, sorted by slice, so that reading one slice skips the others.
    """
    sliced = with_blockwise_running_aggregates(
        rows, keys, id_bucket_levels(order_col), _slice=count_before()
    )
    sliced = sliced.withColumn(
        "_slice",
        F.expr(f"_slice div {limit or get_max_serial_rows(rows.sparkSession)}"),
    )
    sliced = materialize(sliced.sortWithinPartitions("_slice"))
    for slice_index in range(sliced.agg(F.zeroifnull(F.max("_slice") + 1)).first()[0]):
        yield sliced.filter(F.col("_slice") == slice_index).drop("_slice")


def _with_aggregate_inputs(
    rows: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns({name: agg.value for name, agg in aggregates.items()})


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: agg.merge(agg.aggregate(name).over(window), F.lit(None))
            for name, agg in aggregates.items()
        }
    )


def _aggregate_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    levels: list[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    *coarser_levels, finest_level = levels
    block_keys = [*keys, *coarser_levels]
    within_block = _aggregate_preceding_rows(
        rows, block_keys, [finest_level], aggregates
    )
    if not coarser_levels:
        return within_block
    block_totals = rows.groupBy(*block_keys).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    block_prefixes = _aggregate_in_blocks(
        block_totals, keys, coarser_levels, aggregates
    ).select(*block_keys, F.struct(*aggregates).alias("_carried"))
    merged_cols = {
        name: agg.merge(F.col(name), F.col("_carried")[name])
        for name, agg in aggregates.items()
    }
    return (
        within_block.join(block_prefixes, block_keys)
        .withColumns(merged_cols)
        .drop("_carried")
    )
