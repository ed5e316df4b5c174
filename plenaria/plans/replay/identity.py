"""Resolve which row each id refers to at every position in the request log.

An *event* identifies an id by ``table_name, row_id`` and has a ``verb``:

- ``stored`` registers a row that exists before the log begins. It cannot be deleted before sequence number
  ``delete_after`` or rekeyed before ``rekey_after`` (its two *holds*). A cascading delete removes it at ``ends_at``.
- ``delete``, ``rekey`` and ``upsert`` are the corresponding requests.
- ``use`` looks up the row as the parent of a new child row, and may extend either hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.operators.folding import fold_groups
from plenaria.operators.frames import union_all
from plenaria.operators.joins import mark_matches
from plenaria.operators.running import (
    id_bucket_levels,
    max_before,
    with_running_aggregates,
)
from plenaria.plans.replay.batch import Batch
from plenaria.schema import id_column
from plenaria.sources.scratch import materialize

NEVER = 2**63 - 1
"""Sentinel deletion ``seq`` for a row that is never deleted in the log."""

_OPTIONAL_COLUMNS = ("new_id", "delete_after", "rekey_after", "ends_at")
_DECISION_SCHEMA = "table_name string, row_id long, seq long, verb string, new_id long, outcome string, origin long, born long"


@dataclass
class IdHolder:
    """The row currently assigned to an id.

    ``origin`` is its original id. ``born`` is the ``seq`` of the upsert that created it, or ``None`` for a stored row.
    """

    origin: int
    born: int | None = None
    delete_after: int = -NEVER
    rekey_after: int = -NEVER
    ends_at: int = NEVER

    def hold(self, delete_after: int | None, rekey_after: int | None) -> None:
        if delete_after is not None:
            self.delete_after = max(self.delete_after, delete_after)
        if rekey_after is not None:
            self.rekey_after = max(self.rekey_after, rekey_after)


class IdRegistry:
    """Fold state that maps each id in one group to its current row."""

    def __init__(self) -> None:
        self._holders: dict[tuple[str, int], IdHolder] = {}

    def find(self, table: str, row_id: int, seq: int) -> IdHolder | None:
        holder = self._holders.get((table, row_id))
        return holder if holder and seq < holder.ends_at else None

    def store(self, event: tuple) -> None:
        holder = IdHolder(
            event.row_id, ends_at=NEVER if event.ends_at is None else event.ends_at
        )
        holder.hold(event.delete_after, event.rekey_after)
        self._holders[event.table_name, event.row_id] = holder

    def apply(self, event: tuple) -> tuple[str, IdHolder | None]:
        """Apply a request and return its outcome and the matched row, if any."""
        key = event.table_name, event.row_id
        holder = self.find(*key, event.seq)
        if event.verb == "upsert":
            return "applied", self._holders.setdefault(
                key, IdHolder(event.row_id, born=event.seq)
            )
        if holder is None:
            return "not_found", None
        if event.verb == "use":
            holder.hold(event.delete_after, event.rekey_after)
            return "found", holder
        if rejection_reason := self._refusal(event, holder):
            return rejection_reason, holder
        del self._holders[key]
        if event.verb == "rekey":
            self._holders[event.table_name, event.new_id] = holder
        return "applied", holder

    def _refusal(self, event: tuple, holder: IdHolder) -> str | None:
        if event.verb == "delete":
            return "blocked" if event.seq < holder.delete_after else None
        if event.new_id is None:
            return "invalid"
        if event.new_id == event.row_id:
            return "unchanged"
        if self.find(event.table_name, event.new_id, event.seq):
            return "taken"
        return "blocked" if event.seq < holder.rekey_after else None


def resolve_requests(
    batch: Batch, requests: DataFrame, stored_rows: DataFrame
) -> DataFrame:
    """Resolve ``requests`` in order, adding the ``outcome`` and the matched row's ``origin`` and ``born``."""
    events = batch.admit(build_identity_events(batch, requests, stored_rows), ["group"])
    return materialize(
        fold_groups(events, ["group"], ["seq"], _resolve_group, _DECISION_SCHEMA)
    )


def resolve_read_only_requests(
    requests: DataFrame, decisions: DataFrame, stored_rows: DataFrame
) -> DataFrame:
    """Resolve read-only requests like ``use`` events, returning only those that match a stored row.

    They do not change state, so no fold is needed. Each is resolved from the latest preceding delete or rekey of its
    id, which a running maximum finds in parallel even for a hot key.
    """
    key_columns = ["table_name", "row_id"]
    id_changes = decisions.filter("outcome = 'applied' AND verb IN ('delete', 'rekey')")
    rekey_targets = id_changes.filter("verb = 'rekey' AND born IS NULL").withColumn(
        "row_id", F.col("new_id")
    )
    lookups = mark_matches(requests.filter("row_id IS NOT NULL"), stored_rows, "stored")
    timeline = union_all(
        [
            lookups,
            id_changes.select(*key_columns, "seq"),
            rekey_targets.select(*key_columns, "seq", "origin"),
        ]
    )
    last_change = max_before(
        F.when(F.col("stored").isNull(), F.struct("seq", "origin"))
    )
    resolved = with_running_aggregates(
        materialize(timeline), key_columns, id_bucket_levels("seq"), last=last_change
    ).filter("stored IS NOT NULL")
    origin = F.when(
        F.col("stored") & F.col("last").isNull(), F.col("row_id")
    ).otherwise(F.col("last.origin"))
    return resolved.select(
        *key_columns,
        "seq",
        "verb",
        F.lit("found").alias("outcome"),
        origin.alias("origin"),
    ).dropna()


def build_identity_events(
    batch: Batch, requests: DataFrame, stored_rows: DataFrame
) -> DataFrame:
    """Union the ``requests`` that have an id with the ``stored_rows`` they reference, and assign each a group."""
    requests = requests.filter("row_id IS NOT NULL")
    referenced_ids = requests.select(
        "table_name", F.explode(F.array("row_id", "new_id")).alias("row_id")
    ).distinct()
    stored_events = stored_rows.join(
        referenced_ids, ["table_name", "row_id"], "left_semi"
    ).withColumn("verb", F.lit("stored"))
    events = union_all([requests, stored_events])
    missing_columns = {
        column: F.lit(None).cast("long")
        for column in _OPTIONAL_COLUMNS
        if column not in events.columns
    }
    return batch.with_group(events.withColumns(missing_columns))


def get_deletions(
    decisions: DataFrame, table: str, seq_alias: str = "deleted_at"
) -> DataFrame:
    """Return the pre-batch id of each deleted stored row of ``table``, with the delete's ``seq`` as ``seq_alias``."""
    deleted = decisions.filter(
        "verb = 'delete' AND outcome = 'applied' AND born IS NULL"
    )
    return (
        deleted.filter(F.col("table_name") == table)
        .select("origin", "seq")
        .toDF(id_column(table), seq_alias)
    )


def get_resolved_lookups(decisions: DataFrame, table: str, id_alias: str) -> DataFrame:
    """Return the ``seq`` of each ``use`` matching a stored row of ``table``, with its pre-batch id as ``id_alias``."""
    found = decisions.filter("outcome = 'found' AND born IS NULL").filter(
        F.col("table_name") == table
    )
    return found.select("seq", F.col("origin").alias(id_alias))


def _resolve_group(events: Iterator[tuple]) -> Iterator[tuple]:
    registry = IdRegistry()
    for event in events:
        if event.verb == "stored":
            registry.store(event)
            continue
        outcome, holder = registry.apply(event)
        origin, created_seq = (holder.origin, holder.born) if holder else (None, None)
        yield event.table_name, event.row_id, event.seq, event.verb, event.new_id, outcome, origin, created_seq
