"""Allocate ids for inserted rows. Ids depend only on earlier requests, so batch boundaries do not affect them.

Every insert, even a rejected one, consumes the next id from its table's counter. A request that supplies an explicit
id advances the counter past it, so an allocated id never collides with an existing one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.operators.running import (
    id_bucket_levels,
    max_before,
    with_blockwise_running_aggregates,
    sum_before,
)
from plenaria.plans.writes.inserts import INSERTABLE
from plenaria.sources.scratch import materialize

ID_CEILING = 2**62
"""Allocation never reaches this value, so the counter does not need to skip higher ids."""

REKEY_GAP = 1_000_000
"""Clients rekey rows into ranges of adjacent ids, so the counter leaves a gap of this size after a rekey."""

# Filters for the requests that look up each entity by id, excluding its own deletes and rekeys.
_ID_USAGE_FILTERS = {
    "venue": "verb = 'insert' AND entity = 'conference'",
    "participant": "verb IN ('upsert', 'presence')",
    "conference": "verb IN ('update', 'presence', 'report') OR verb = 'insert' AND entity = 'session'",
    "session": "false",
}


def allocate_ids(requests: DataFrame, last_ids: Mapping[str, int]) -> DataFrame:
    """Return ``seq, entity, is_insert, counter`` for the requests that advance a counter, starting from ``last_ids``.

    ``counter`` is the value immediately after the request, which for an insert is the new id.
    """

    def by_entity(values: Mapping[str, Column | int]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("entity") == entity, value)
                for entity, value in values.items()
            )
        )

    is_insert = F.col("verb") == "insert"
    is_rekey = F.col("verb") == "rekey"
    explicit_id = F.when(
        is_rekey,
        by_entity({entity: F.col(f"new_{entity}_id") for entity in INSERTABLE}),
    )
    explicit_id = explicit_id.when(
        F.expr("verb = 'upsert' AND entity = 'participant'"), F.col("participant_id")
    )
    counter_requests = requests.filter(
        F.col("entity").isin(*INSERTABLE)
        & (is_insert | explicit_id.between(0, ID_CEILING))
    )
    floor = explicit_id + F.when(is_rekey, REKEY_GAP).otherwise(0)
    events = counter_requests.select(
        "seq", "entity", is_insert.alias("is_insert"), floor.alias("floor")
    ).distinct()

    increment = F.col("is_insert").cast("int")
    levels = id_bucket_levels("seq")
    with_counts = materialize(
        with_blockwise_running_aggregates(
            events, ["entity"], levels, drawn=sum_before(increment)
        )
    )
    with_offsets = with_blockwise_running_aggregates(
        with_counts,
        ["entity"],
        levels,
        lift=max_before(F.col("floor") - F.col("drawn")),
    )
    counter = F.greatest(
        F.greatest(by_entity(last_ids), "lift") + F.col("drawn") + increment, "floor"
    )
    return materialize(
        with_offsets.select("seq", "entity", "is_insert", counter.alias("counter"))
    )


def find_first_new_id_reference(
    requests: DataFrame, allocated_ids: DataFrame
) -> int | None:
    """Return the lowest ``seq`` of a request that references an id allocated to an earlier insert, if any."""
    id_structs = []
    for entity, usage_filter in _ID_USAGE_FILTERS.items():
        is_delete_or_rekey = F.col("verb").isin("delete", "rekey") & (
            F.col("entity") == entity
        )
        for column, condition in (
            (f"{entity}_id", is_delete_or_rekey | F.expr(usage_filter)),
            (f"new_{entity}_id", is_delete_or_rekey),
        ):
            id_structs.append(
                F.struct(
                    F.lit(entity).alias("entity"),
                    F.when(condition, F.col(column)).alias("counter"),
                )
            )
    referenced_ids = requests.select(
        F.col("seq").alias("used_at"), F.inline(F.array(*id_structs))
    )
    new_id_references = referenced_ids.join(
        allocated_ids.filter("is_insert"), ["entity", "counter"]
    ).filter("seq < used_at")
    return new_id_references.agg(F.min("used_at")).first()[0]
