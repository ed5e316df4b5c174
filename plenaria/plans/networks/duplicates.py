"""Deduplicate participants who registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null
from plenaria.functions.text import normalize_text
from plenaria.operators.components import with_component
from plenaria.operators.groups import top_k_per_group
from plenaria.operators.joins import join_aggregate
from plenaria.plans.facts import ADMISSION_KEY
from plenaria.sources.database import Source, open_database
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import append, open_warehouse, replace

_JOB_NAME = "merge_duplicate_participants"


def merge_duplicate_participants(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge duplicate participants into the record with the lowest id (the survivor) and remap their admissions.

    Records match on email, or on first name, last name and birth date, ignoring case and surrounding spaces. Writes
    ``participants`` with only the survivors and ``admissions`` with the earliest row per session and participant.
    Returns ``participant_id, survivor_id, n_records, n_sessions`` for every pre-merge record. The result is also
    persisted, and a rerun returns the stored result unless another job has written since.
    """
    warehouse = open_warehouse(spark, output, _JOB_NAME)
    if warehouse.progress(_JOB_NAME) == warehouse.version:
        return warehouse.read(_JOB_NAME)
    db = open_database(spark, source).updated_from(warehouse)
    participants = db["participants"]
    records = with_component(
        participants,
        "participant_id",
        _build_match_keys(participants),
        ["identity"],
        "survivor_id",
    )
    id_mapping = records.filter("participant_id <> survivor_id").select(
        "participant_id", "survivor_id"
    )
    admissions = materialize(_remap_admissions(db["admissions"], id_mapping))
    admissions_by_survivor = admissions.groupBy(
        F.col("participant_id").alias("survivor_id")
    )
    survivor_stats = records.groupBy("survivor_id").agg(F.count("*").alias("n_records"))
    survivor_stats = survivor_stats.join(
        admissions_by_survivor.agg(F.count("session_id").alias("n_sessions")),
        "survivor_id",
        "left",
    ).fillna(0)
    writes = [
        replace(
            "participants",
            records.filter("participant_id = survivor_id").drop("survivor_id"),
        ),
        replace("admissions", admissions),
        append("merged_ids", id_mapping),
        replace(
            _JOB_NAME,
            join_aggregate(records, survivor_stats, "survivor_id").select(
                "participant_id", *survivor_stats.columns
            ),
        ),
    ]
    warehouse.commit(writes, {_JOB_NAME: warehouse.version + 1})
    return warehouse.read(_JOB_NAME)


def _remap_admissions(admissions: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap admissions to survivor ids and keep the earliest per key. Rows with a null key column are all kept."""
    remapped = join_aggregate(admissions, id_mapping, "participant_id", "left")
    remapped = remapped.withColumn(
        "participant_id", F.coalesce("survivor_id", "participant_id")
    )
    keyed = remapped.withColumn(
        "keyless", F.when(~all_not_null(*ADMISSION_KEY), F.col("seq"))
    )
    return top_k_per_group(keyed, [*ADMISSION_KEY, "keyless"], ["seq"], 1).select(
        *admissions.columns
    )


def _build_match_keys(participants: DataFrame) -> DataFrame:
    """Return ``participant_id, identity`` with one row per match key, each key being an array of strings."""
    normalized = participants.withColumns(
        {
            column: normalize_text(column)
            for column in ("email", "first_name", "last_name")
        }
    )
    match_keys = [
        F.when(
            all_not_null(*columns),
            F.array(*(F.col(column).cast("string") for column in columns)),
        )
        for columns in (("email",), ("first_name", "last_name", "birth_date"))
    ]
    return normalized.select(
        "participant_id", F.explode(F.array(*match_keys)).alias("identity")
    )
