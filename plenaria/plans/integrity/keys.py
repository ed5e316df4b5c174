"""Cross-row integrity checks: duplicate keys, orphaned rows and parents without children."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null
from plenaria.functions.text import columns_to_json
from plenaria.operators.constraints import parent_id
from plenaria.operators.frames import run_concurrently, union_all
from plenaria.operators.joins import join_aggregate
from plenaria.operators.references import row_ref_columns
from plenaria.operators.spreading import repartition_by_size
from plenaria.schema import (
    RELATIONS,
    CONSTRAINED_TABLES,
    TABLES,
    id_column,
    get_parent_tables,
)
from plenaria.sources.database import Database, Source, open_database

_COMPOSITE_KEYS = {
    "admission": "admissions",
    "assignment": "assignments",
    "hosting": "hostings",
}

# Each parent should have at least one such child. The data model expects this, but it is not enforced on write.
_REQUIRED_CHILDREN = {
    "session_without_talk": ("sessions", "talks"),
    "conference_without_session": ("conferences", "sessions"),
    "coordinator_without_session": ("coordinators", "sessions"),
    "committee_without_organizer": ("committees", "organizers"),
}


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find admission, assignment and hosting keys that occur with multiple ``seq`` values, and report the one kept.

    Columns: ``key_name, id_a, id_b, n_rows, kept_seq``. Duplicate delivery of the same row is not a violation.
    """
    db = open_database(spark, source)
    return union_all(
        _find_duplicate_keys(db, key_name, relation)
        for key_name, relation in _COMPOSITE_KEYS.items()
    )


def check_unique_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Verify that the first column of each table uniquely identifies its rows, as every other job assumes.

    One row per non-empty table. Columns: ``table_name, n_ids, n_repeated_ids, n_conflicting_ids`` and
    ``n_rows_without_id``. Only feeds may repeat an id, and only with identical values, which are compared by hash.
    """
    db = open_database(spark, source)
    id_usage = union_all(_count_id_usage(db, table) for table in TABLES)
    return id_usage.groupBy("table_name").agg(
        F.count_if("has_id").alias("n_ids"),
        F.count_if(F.expr("has_id AND n_rows > 1")).alias("n_repeated_ids"),
        F.count_if(F.expr("has_id AND differs")).alias("n_conflicting_ids"),
        F.sum(F.when(F.col("has_id"), 0).otherwise(F.col("n_rows"))).alias(
            "n_rows_without_id"
        ),
    )


def check_unique_address(spark: SparkSession, source: Source) -> DataFrame:
    """Find venues with exactly the same street, number and city as another venue.

    Columns: ``venue_id, first_venue_id, n_venues``.
    """
    address_key = RELATIONS["venues"].key
    venues = open_database(spark, source)["venues"].filter(all_not_null(*address_key))
    counts = venues.groupBy(*address_key).agg(
        F.min("venue_id").alias("first_venue_id"), F.count("*").alias("n_venues")
    )
    return join_aggregate(venues, counts.filter("n_venues > 1"), address_key).select(
        "venue_id", "first_venue_id", "n_venues"
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List every foreign key that references a missing row. Null foreign keys are not violations.

    Columns: ``table_name, row_id, column_name, missing_id``.
    """
    db = open_database(spark, source)
    orphan_checks = [
        partial(_find_orphans, db, table, parent)
        for table in CONSTRAINED_TABLES
        for parent in get_parent_tables(table)
    ]
    return union_all(run_concurrently(spark, orphan_checks)).distinct()


def check_min_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """List the sessions, conferences, coordinators and committees that are missing a required child row.

    Columns: ``rule_name, row_id``.
    """
    db = open_database(spark, source)
    return union_all(
        find_childless_rows(db, parent, child).select(
            F.lit(rule).alias("rule_name"), F.col(id_column(parent)).alias("row_id")
        )
        for rule, (parent, child) in _REQUIRED_CHILDREN.items()
    )


def find_childless_rows(db: Database, parent: str, child: str) -> DataFrame:
    """Return the rows of ``parent`` that are not referenced by any row of ``child``.

    The foreign keys are deduplicated first, since Spark cannot split a skewed key on the right side of an anti join.
    """
    join_key = id_column(parent)
    return db[parent].join(db[child].select(join_key).distinct(), join_key, "left_anti")


def _count_id_usage(db: Database, table: str) -> DataFrame:
    row_hashes = db[table].select(
        *row_ref_columns(table),
        F.xxhash64(columns_to_json(TABLES[table].names)).alias("content"),
    )
    id_usage = row_hashes.groupBy("table_name", "row_id").agg(
        F.count("*").alias("n_rows"),
        (F.min("content") != F.max("content")).alias("differs"),
    )
    return id_usage.withColumn("has_id", F.col("row_id").isNotNull()).drop("row_id")


def _find_duplicate_keys(db: Database, key_name: str, relation: str) -> DataFrame:
    id_a, id_b = RELATIONS[relation].key
    by_key = (
        db[relation]
        .filter(all_not_null(id_a, id_b))
        .groupBy(F.col(id_a).alias("id_a"), F.col(id_b).alias("id_b"))
    )
    key_counts = by_key.agg(
        F.count_distinct("seq").alias("n_rows"), F.min("seq").alias("kept_seq")
    )
    return key_counts.filter("n_rows > 1").select(
        F.lit(key_name).alias("key_name"), "*"
    )


def _find_orphans(db: Database, table: str, parent: str) -> DataFrame:
    join_key = id_column(parent)
    foreign_keys = (
        db[table]
        .select(*row_ref_columns(table), parent_id(table, parent).alias(join_key))
        .dropna()
    )
    # Use a left join and a null filter, because Spark would push an anti join below the repartition.
    parent_keys = db[parent].select(join_key, F.lit(True).alias("stored"))
    orphans = (
        repartition_by_size(foreign_keys, join_key)
        .join(parent_keys, join_key, "left")
        .filter("stored IS NULL")
    )
    return orphans.select(
        "table_name",
        "row_id",
        F.lit(join_key).alias("column_name"),
        F.col(join_key).alias("missing_id"),
    )
