"""Resumable job that replays the request log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.frames import run_concurrently, union_all
from plenaria.operators.sieve import prefilter_by_keys
from plenaria.plans.replay.batch import Batch
from plenaria.plans.replay.effects import decide, build_outcomes, build_table_writes
from plenaria.plans.replay.numbering import ID_CEILING
from plenaria.plans.writes.inserts import INSERTABLE
from plenaria.plans.writes.job import log_requests
from plenaria.plans.writes.load import load_into
from plenaria.schema import AS_OF
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.feeds import split_by_offset_range, filter_after_offset
from plenaria.sources.scratch import materialize, scratch_scope
from plenaria.sources.warehouse import Warehouse, open_warehouse

_JOB_NAME = "replay_request_log"
_SUCCESS_OUTCOMES = (
    "accepted",
    "applied",
    "unchanged",
    "present",
    "absent",
    "answered",
)


def replay_request_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    batches: int = 1,
) -> DataFrame:
    """Bring the database up to date by applying all requests in arrival order, enforcing every rule.

    The raw tables are loaded first, unless already loaded, so the database is consistent before and after every
    commit. The backlog is committed in ``batches`` offset ranges, and a rerun resumes after the last commit.

    Returns ``seq, verb, entity, outcome, new_id, n_participants``. Outcome labels match those of the standalone job
    for each verb. Queries are answered as of their position in the log: ``present`` or ``absent``, or ``answered``
    with the conference's participant count. ``new_id`` is the id of an accepted insert. Later requests may reference
    it, at the cost of an extra commit; prefer ``insert_by_name`` for logs where this is common.
    """
    raw_db = open_database(spark, source)
    warehouse = open_warehouse(spark, output, _JOB_NAME)
    load_into(raw_db, warehouse, as_of)
    for requests in split_by_offset_range(
        filter_after_offset(raw_db["requests"], warehouse.progress(_JOB_NAME)), batches
    ):
        has_pending = True
        while has_pending:
            with scratch_scope(spark):
                has_pending = _commit_batch(
                    raw_db.updated_from(warehouse), requests, warehouse
                )
    return warehouse.read(_JOB_NAME)


def _commit_batch(
    current_db: Database, requests: DataFrame, warehouse: Warehouse
) -> bool:
    """Commit as many pending ``requests`` as fit in one batch, and return whether any remain."""
    db = current_db.with_tables(
        requests=filter_after_offset(requests, warehouse.progress(_JOB_NAME))
    )
    last_seq, n_requests = db["requests"].agg(F.max("seq"), F.count("*")).first()
    if not n_requests and _JOB_NAME in warehouse:
        return False
    last_ids = _get_last_ids(current_db, warehouse)
    batch = Batch(db, last_seq, n_requests, last_ids)
    decisions = decide(batch)
    outcomes, writes = run_concurrently(
        db.spark,
        [
            lambda: materialize(build_outcomes(batch, decisions)),
            lambda: build_table_writes(batch, decisions),
        ],
    )

    counters = last_ids | dict(
        batch.within(batch.drawn).groupBy("entity").agg(F.max("counter")).collect()
    )
    progress = {
        _id_counter_key(entity): last_id for entity, last_id in counters.items()
    }
    rejected = prefilter_by_keys(
        db["requests"],
        outcomes.filter(~F.col("outcome").isin(*_SUCCESS_OUTCOMES)).select("seq"),
    )
    writes += log_requests(
        _JOB_NAME, db.with_tables(requests=rejected), outcomes, _SUCCESS_OUTCOMES
    )
    warehouse.commit(writes, progress | {_JOB_NAME: batch.last_seq})
    return batch.last_seq != last_seq


def _get_last_ids(current_db: Database, warehouse: Warehouse) -> dict[str, int]:
    """Return each entity's last committed id counter or its highest stored id, whichever is greater."""
    stored_ids = union_all(
        current_db[f"{entity}s"].select(F.col(f"{entity}_id").alias(entity))
        for entity in INSERTABLE
    )
    max_ids = stored_ids.agg(
        *(
            F.max(F.when(F.col(entity) <= ID_CEILING, F.col(entity)))
            for entity in INSERTABLE
        )
    ).first()
    return {
        entity: max(max_id or 0, warehouse.progress(_id_counter_key(entity)) or 0)
        for entity, max_id in zip(INSERTABLE, max_ids)
    }


def _id_counter_key(entity: str) -> str:
    return f"{_JOB_NAME}.last_{entity}_id"
