"""The range of the request log processed in a single commit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, first_matching_label
from plenaria.operators.components import connected_components
from plenaria.operators.constraints import ROW_VIOLATIONS, mark_row_violations
from plenaria.operators.frames import run_concurrently
from plenaria.operators.running import find_first_id_over_limit
from plenaria.plans.replay.numbering import allocate_ids, find_first_new_id_reference
from plenaria.plans.writes.inserts import INSERTABLE
from plenaria.plans.writes.participants import validate_upserts
from plenaria.schema import TABLES
from plenaria.session import get_max_serial_rows
from plenaria.sources.database import Database
from plenaria.sources.requests import get_row_requests, parse_requests
from plenaria.sources.scratch import materialize


class Batch:
    """The pending requests in ``db``, parsed and validated with row-level checks only.

    The batch ends at ``last_seq``, normally the end of the log. It is truncated if a request references a row inserted
    in the same batch, which must be committed first, or if a group of requests that must run sequentially exceeds the
    per-task row limit. Results computed before truncation stay valid because no request depends on a later one.
    """

    def __init__(
        self, db: Database, last_seq: int, n_requests: int, last_ids: Mapping[str, int]
    ):
        self.drawn = allocate_ids(db["requests"], last_ids)
        if (
            cutoff_seq := find_first_new_id_reference(db["requests"], self.drawn)
        ) is not None:
            db, last_seq = (
                db.with_tables(
                    requests=db["requests"].filter(F.col("seq") < cutoff_seq)
                ),
                cutoff_seq - 1,
            )
        self.db = db
        self.last_seq = last_seq
        self._n_requests = n_requests
        changes = get_row_requests(db, "delete", "rekey").drop("entity")
        inserts = [_validate_inserts(db, entity, self.drawn) for entity in INSERTABLE]
        tasks = [
            partial(materialize, df) for df in (changes, validate_upserts(db), *inserts)
        ]
        tasks.append(partial(_linked_ids, changes))
        self.changes, self.upserts, *inserts, self._linked_ids = run_concurrently(
            db.spark, tasks
        )
        self.inserts = dict(zip(INSERTABLE, inserts))

    def within(self, df: DataFrame) -> DataFrame:
        """Filter to rows up to ``last_seq``. Rows with a null ``seq`` represent stored rows and are kept."""
        return df.filter(F.col("seq").isNull() | (F.col("seq") <= self.last_seq))

    def admit(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Truncate the batch so no group of ``events`` exceeds the per-task row limit, and return the events in it."""
        max_rows = get_max_serial_rows(self.db.spark)
        if self._n_requests > max_rows:
            cutoff_seq = find_first_id_over_limit(
                self.within(events).filter("seq IS NOT NULL"), keys, "seq", max_rows
            )
            if cutoff_seq is not None:
                self.last_seq = cutoff_seq - 1
        return self.within(events)

    def with_group(self, events: DataFrame) -> DataFrame:
        """Add a ``group`` column whose value is shared by all ids in a table that are connected by key changes."""
        nodes = events.withColumn("node", F.xxhash64("table_name", "row_id")).join(
            self._linked_ids, "node", "left"
        )
        return nodes.select(
            *events.columns, F.coalesce("component", "node").alias("group")
        )


def _validate_inserts(db: Database, entity: str, allocated_ids: DataFrame) -> DataFrame:
    """Return the insert requests with their allocated ids and ``fault``, the first row-level violation or null."""
    id_column, *columns = TABLES[f"{entity}s"].names
    entity_allocations = allocated_ids.filter(
        F.col("is_insert") & (F.col("entity") == entity)
    )
    new_ids = entity_allocations.select("seq", F.col("counter").alias(id_column))
    inserts = parse_requests(db, "insert", entity, *columns).join(new_ids, "seq")
    violations = {name: F.col(name) for name in ("unreadable", *ROW_VIOLATIONS)}
    return (
        mark_row_violations(inserts, f"{entity}s")
        .withColumn("fault", first_matching_label(violations))
        .drop(*violations)
    )


def _linked_ids(changes: DataFrame) -> DataFrame:
    """Return the connected components of ids linked by key changes.

    Ids are hashed with their table name. A hash collision only merges two groups, which does not affect the results.
    """
    rekeys = changes.filter(
        (F.col("verb") == "rekey") & all_not_null("row_id", "new_id")
    )
    return connected_components(
        rekeys.select(
            F.xxhash64("table_name", "row_id").alias("a"),
            F.xxhash64("table_name", "new_id").alias("b"),
        )
    )
