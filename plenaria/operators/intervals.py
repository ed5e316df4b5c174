"""Operators on date intervals: rows with a key, a ``start_date`` and an ``end_date``, both inclusive.

Two intervals with the same key overlap if each starts on or before the day the other ends. The same predicate applies
to reversed intervals (end before start). An interval with a null key or date overlaps nothing.

Every window here runs over rows already aggregated by date, so its size depends on the distinct dates rather than on
the number of intervals per key.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, is_true
from plenaria.operators.joins import (
    TILE_ROWS,
    join_aggregate,
    tiled_join,
    compute_grid_size,
)

DATE_COLUMNS = ("start_date", "end_date")

_CELL_BITS = 6
_CELL_LEVELS = 3


def is_valid_interval() -> Column:
    """Return whether an interval has both dates and doesn't end before it starts."""
    return F.col("start_date") <= F.col("end_date")


def mark_overlaps(
    df: DataFrame, existing_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the boolean ``flag_col`` to ``df``: whether the interval overlaps any interval in ``existing_df``.

    This avoids a pairwise join. It needs only the latest end among the existing intervals that start on or before
    the row's end date.
    """
    existing_starts = existing_df.filter(all_not_null(key, *DATE_COLUMNS)).select(
        key, F.col("start_date").alias("end_date"), F.col("end_date").alias("_reach")
    )
    events = existing_starts.unionByName(
        df.select(key, "end_date").dropna(), allowMissingColumns=True
    )
    running_max_end = F.max(F.max("_reach")).over(
        Window.partitionBy(key).orderBy("end_date")
    )
    max_ends = events.groupBy(key, "end_date").agg(running_max_end.alias("_reach"))
    joined_df = join_aggregate(df, max_ends, [key, "end_date"], "left")
    return joined_df.select(
        *df.columns, is_true(F.col("_reach") >= F.col("start_date")).alias(flag_col)
    )


def find_overlapping_intervals(df: DataFrame, key: str) -> DataFrame:
    """Return the intervals that overlap at least one other, using a sweep line instead of a pairwise join.

    A valid interval overlaps itself, so its start is compared with the *second* latest end among the intervals that
    start on or before its end. A reversed interval's start is compared with the latest.
    """
    interval_counts = (
        df.filter(all_not_null(key, *DATE_COLUMNS)).groupBy(key, *DATE_COLUMNS).count()
    )
    events = interval_counts.select(
        "*", F.posexplode(F.array(*DATE_COLUMNS)).alias("is_end", "day")
    )
    window = Window.partitionBy(key).orderBy("day", "is_end", *DATE_COLUMNS)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_start = F.when(F.col("is_end") == 0, F.col("end_date"))
    second_end_candidate = F.when(
        (F.col("count") > 1) | (end_if_start <= F.col("latest")), end_if_start
    ).when(end_if_start.isNotNull(), F.col("latest"))
    sweep_df = events.withColumn("latest", F.max(end_if_start).over(preceding_window))
    sweep_df = sweep_df.withColumn(
        "second", F.max(second_end_candidate).over(preceding_window)
    )
    other_end = F.when(is_valid_interval(), F.col("second")).otherwise(F.col("latest"))
    overlaps = sweep_df.filter(
        (F.col("is_end") == 1) & (other_end >= F.col("start_date"))
    ).select(key, *DATE_COLUMNS)
    return join_aggregate(df, overlaps, [key, *DATE_COLUMNS], "left_semi")


def find_overlapping_pairs(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return each overlapping pair once, as the key plus ``earlier`` and ``later`` structs of id and dates.

    When two intervals overlap, the earlier one contains the later one's start date. Each interval is decomposed exactly
    into aligned cells of 1, 64 and 4,096 days and joined to the start dates in those cells. The join therefore produces
    few false candidates, a hot key is distributed by date, and even an interval of centuries explodes into few rows.
    Hot keys are also salted, in case all their pairs fall on one day.
    """
    intervals = df.filter(all_not_null(key, *DATE_COLUMNS))
    hot_keys = intervals.groupBy(key).count().filter(F.col("count") > TILE_ROWS)
    intervals = join_aggregate(intervals, hot_keys, key, "left").withColumn(
        "tiles", compute_grid_size(F.col("count"), df.sparkSession)
    )
    interval = F.struct("start_date", id_col, "end_date")
    start_sql = "bigint(unix_date(start_date))"
    stop_sql = "bigint(unix_date(end_date)) + 1"
    levels = range(_CELL_LEVELS)
    covering_cells = F.concat(
        *(F.expr(_covering_cells_sql(start_sql, stop_sql, level)) for level in levels)
    )
    start_cells = F.array(
        *(
            F.expr(
                _cell_id_sql(f"shiftright({start_sql}, {_CELL_BITS * level})", level)
            )
            for level in levels
        )
    )
    earlier_df = intervals.filter(is_valid_interval()).select(
        key, "tiles", interval.alias("earlier"), F.explode(covering_cells).alias("cell")
    )
    later_df = intervals.select(
        key, "tiles", interval.alias("later"), F.explode(start_cells).alias("cell")
    )
    is_overlap = (F.col("earlier") < F.col("later")) & (
        F.col("earlier.start_date") <= F.col("later.end_date")
    )
    return (
        tiled_join(earlier_df, later_df, [key, "cell"]).filter(is_overlap).drop("cell")
    )


def compute_occupancy_segments(df: DataFrame, key: str) -> DataFrame:
    """Split each key's timeline into segments at every interval boundary. Reversed intervals are ignored.

    Returns ``key, first_day, next_day, load, arrivals``: ``load`` intervals are active on every day in
    ``[first_day, next_day)``, and ``arrivals`` of them start on ``first_day``. The last segment of a key has zero
    ``load`` and a null ``next_day``.
    """
    boundaries = F.posexplode(F.array("start_date", F.date_add("end_date", 1))).alias(
        "leaves", "first_day"
    )
    daily_counts = (
        df.filter(F.col(key).isNotNull() & is_valid_interval())
        .select(key, boundaries)
        .groupBy(key, "first_day")
        .agg(
            F.sum(1 - F.col("leaves")).alias("arrivals"),
            F.sum("leaves").alias("departures"),
        )
    )
    window = Window.partitionBy(key).orderBy("first_day")
    return daily_counts.select(
        key,
        "first_day",
        F.lead("first_day").over(window).alias("next_day"),
        F.sum(F.col("arrivals") - F.col("departures")).over(window).alias("load"),
        "arrivals",
    )


def _cell_id_sql(index_sql: str, level: int) -> str:
    return f"({index_sql}) * {_CELL_LEVELS} + {level}"


def _covering_cells_sql(start_sql: str, stop_sql: str, level: int) -> str:
    """Build SQL for the cells at ``level`` that fit in ``[start_sql, stop_sql)`` but in no larger cell that does."""

    def full_cell_bounds(cell_level: int) -> tuple[str, str]:
        bits = _CELL_BITS * cell_level
        return (
            f"shiftright({start_sql} - 1, {bits}) + 1",
            f"shiftright({stop_sql}, {bits})",
        )

    def cell_range_sql(low: str, high: str) -> str:
        cell_ids = f"sequence({_cell_id_sql(low, level)}, {_cell_id_sql(f'{high} - 1', level)}, {_CELL_LEVELS})"
        return f"if({low} < {high}, {cell_ids}, array())"

    low, high = full_cell_bounds(level)
    if level == _CELL_LEVELS - 1:
        return cell_range_sql(low, high)
    inner_low, inner_high = (
        f"shiftleft({bound}, {_CELL_BITS})" for bound in full_cell_bounds(level + 1)
    )
    boundary_cells = (
        f"concat({cell_range_sql(low, inner_low)}, {cell_range_sql(inner_high, high)})"
    )
    return (
        f"if({inner_low} < {inner_high}, {boundary_cells}, {cell_range_sql(low, high)})"
    )


class IntervalIndex:
    """In-memory index of one venue's booked intervals, used as fold state. Dates are numeric day offsets.

    Intervals are bucketed by length, so an overlap search looks back no further than each bucket's maximum length.
    """

    def __init__(self) -> None:
        self._copies: Counter[tuple[int, int]] = Counter()
        self._shelves: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def hold(self, start: int | None, end: int | None) -> None:
        if start is None or end is None:
            return
        self._copies[start, end] += 1
        if self._copies[start, end] == 1:
            insort(self._shelf(start, end), (start, end))

    def release(self, start: int | None, end: int | None) -> None:
        if start is None or end is None:
            return
        self._copies[start, end] -= 1
        if not self._copies[start, end]:
            bucket = self._shelf(start, end)
            del bucket[bisect_left(bucket, (start, end))], self._copies[start, end]

    def clashes(self, start: int, end: float) -> bool:
        for max_length, bucket in self._shelves.items():
            for index in reversed(
                range(
                    bisect_left(bucket, (start - max_length,)),
                    bisect_left(bucket, (end + 1,)),
                )
            ):
                if bucket[index][1] >= start:
                    return True
        return False

    def _shelf(self, start: int, end: int) -> list[tuple[int, int]]:
        return self._shelves[1 << max(end - start, 7).bit_length()]
