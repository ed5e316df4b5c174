"""Validate partial updates (patches), each against the row state produced by the earlier applied patches.

No sequential fold is used. Each pass assumes a set of applied patches, reconstructs every row's history with running
maxima, and validates all patches against it. A row is valid after one applied patch, so later violations can only come
from a patch's own values, and two passes resolve the row-level constraints. Unique key conflicts between rows require
iterating to a fixed point.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import any_of, first_matching_label
from plenaria.operators.constraints import (
    trim_to_width,
    mark_orphans,
    orphan_flag_names,
    row_violation_conditions,
)
from plenaria.operators.frames import union_all
from plenaria.operators.joins import join_aggregate, mark_matches
from plenaria.operators.running import (
    id_bucket_levels,
    max_before,
    sum_before,
    with_running_aggregates,
)
from plenaria.schema import AS_OF, RELATIONS, TABLES
from plenaria.sources.database import Database
from plenaria.sources.scratch import materialize


def validate_patches(
    patches: DataFrame, table: str, db: Database, as_of: date = AS_OF
) -> DataFrame:
    """Return ``seq``, the full patched row and the rejection ``reason`` (null if valid) for each patch of a stored id.

    ``patches`` has ``seq`` and the columns of ``table``. A null leaves the existing value unchanged.
    """
    id_col, *columns = TABLES[table].names
    stored = trim_to_width(db[table], table)
    unique_key = RELATIONS[table].key
    incoming = trim_to_width(patches, table).select(
        "seq", id_col, F.struct(*columns).alias("sent")
    )
    matched = incoming.join(
        stored.select(id_col, F.struct(*columns).alias("stored")), id_col
    )

    def run_validation_pass(df: DataFrame) -> DataFrame:
        patched = df.withColumns(
            {
                column: F.coalesce(f"sent.{column}", f"before.{column}")
                for column in columns
            }
        )
        reasons = row_violation_conditions(table, as_of) | {
            "orphan": any_of(map(F.col, orphan_flag_names(table).values()))
        }
        if unique_key:
            patched, reasons["duplicate"] = _mark_key_conflicts(
                materialize(patched), stored, unique_key
            ), F.col("taken")
        return materialize(
            mark_orphans(patched, table, db).withColumn(
                "reason", first_matching_label(reasons)
            )
        )

    validated = run_validation_pass(
        matched.withColumns({"before": F.col("stored"), "assumed": F.lit(False)})
    )
    while True:
        assumed = validated.select(
            *matched.columns, F.col("reason").isNull().alias("assumed")
        )
        validated = run_validation_pass(_with_previous_state(assumed, id_col, columns))
        if (
            not unique_key
            or validated.filter(F.col("assumed") != F.col("reason").isNull()).isEmpty()
        ):
            return validated.select("seq", id_col, *columns, "reason")


def _with_previous_state(
    patches: DataFrame, id_col: str, columns: list[str]
) -> DataFrame:
    """Add ``before``, the row state after applying all earlier patches flagged as ``assumed``."""
    latest_values = {}
    for column in columns:
        value = F.col(f"sent.{column}")
        latest_values[column] = max_before(
            F.when(F.col("assumed") & value.isNotNull(), F.struct("seq", value))
        )
    previous_state = F.struct(
        *(
            F.coalesce(f"{column}.{column}", f"stored.{column}").alias(column)
            for column in columns
        )
    )
    history = with_running_aggregates(
        patches, [id_col], id_bucket_levels("seq"), **latest_values
    )
    return history.select(*patches.columns, previous_state.alias("before"))


def _mark_key_conflicts(
    patched: DataFrame, stored: DataFrame, unique_key: tuple[str, ...]
) -> DataFrame:
    """Add ``taken``, true if the patch changes the row's unique key to one that another row has at that ``seq``."""
    new_key = F.struct(*unique_key)
    old_key = F.struct(*(f"before.{column}" for column in unique_key))
    key_changes = patched.filter(new_key != old_key)
    delta = F.col("assumed").cast("int")
    events = [
        key_changes.select(
            new_key.alias("key"), "seq", delta.alias("step"), F.lit(True).alias("asks")
        ),
        key_changes.select(old_key.alias("key"), "seq", (-delta).alias("step")),
    ]
    running_deltas = with_running_aggregates(
        union_all(events),
        ["key"],
        id_bucket_levels("seq"),
        gained=sum_before(F.col("step")),
    )
    key_counts = join_aggregate(
        running_deltas.filter("asks"),
        stored.groupBy(new_key.alias("key")).count(),
        "key",
        "left",
    )
    return mark_matches(
        patched,
        key_counts.filter(F.zeroifnull("count") + F.col("gained") > 0).select("seq"),
        "taken",
    )
