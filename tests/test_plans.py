"""Test physical plan properties that affect scalability but do not show up in query results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria import open_database
from plenaria.operators.groups import top_k_per_group
from plenaria.operators.joins import join_aggregate
from plenaria.operators.key_ranges import cluster_by_key, build_key_range_filter
from plenaria.plans.listings.events import hosting_overlaps
from plenaria.plans.planning.venues import near_duplicate_venues
from plenaria.plans.reports.figures import conference_attendance
from plenaria.plans.rules.audits import venue_overlaps
from plenaria.plans.rules.gates import get_requested_bookings
from tests.support.tables import (
    enable_production_settings,
    day,
    get_sample_folder,
    write_tables,
)


def get_executed_plan(df: DataFrame) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    for key, value in {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }.items():
        spark.conf.set(key, value)
    df = spark.range(0, 5000, numPartitions=4).withColumn(
        "key", F.greatest(F.col("id") - 4900, F.lit(0))
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 5000
    assert "skew=true" in get_executed_plan(joined_df)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.hash("id"))
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(top_k_per_group(df, ["key"], ["id"], 3)),
    )


def test_attendance_prunes_admissions_to_two_columns(spark):
    plan = get_executed_plan(conference_attendance(spark, get_sample_folder("sf0.001")))
    assert "ReadSchema: struct<session_id:bigint,participant_id:bigint>" in plan


def test_requested_bookings_pushes_down_filters_and_prunes_payload_fields(spark):
    plan = get_executed_plan(
        get_requested_bookings(open_database(spark, get_sample_folder("sf0.001")))
    )
    assert "EqualTo(verb,insert), EqualTo(entity,conference)" in plan
    assert "payload:struct<start_date:string,end_date:string>>" in plan


def test_venue_overlaps_join_key_includes_date_bucket(spark):
    assert re.search(
        r"SortMergeJoin \[venue_id#\w+, cell#",
        get_executed_plan(venue_overlaps(spark, get_sample_folder("sf0.001"))),
    )


@pytest.mark.parametrize(
    "query",
    [venue_overlaps, hosting_overlaps, near_duplicate_venues],
    ids=lambda q: q.__name__,
)
def test_each_task_produces_under_a_quarter_of_hot_key_pairs(spark, tmp_path, query):
    enable_production_settings(spark).conf.set("spark.sql.shuffle.partitions", "16")
    skewed_ids = {key: key if key % 3 else 0 for key in range(2400)}
    source = write_tables(
        tmp_path,
        venues=[
            dict(venue_id=key, street="Elm Row", street_number=skewed_id, city="Arden")
            for key, skewed_id in skewed_ids.items()
        ],
        conferences=[
            dict(
                conference_id=key,
                venue_id=skewed_ids[key],
                start_date=day(1),
                end_date=day(1),
            )
            for key in skewed_ids
        ],
        conference_links=[
            dict(seq=key, kind="hosting", conference_id=key, venue_id=skewed_id)
            for key, skewed_id in skewed_ids.items()
        ],
    )
    partition_sizes = [
        row["count"]
        for row in query(spark, source)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 800 * 799 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    "ids",
    [[], [5, 39_000], [*range(-70, 70), *range(39_900, 40_100), 2**63 - 1, -(2**63)]],
)
def test_key_range_filter_prunes_clustered_table_scan_for_small_batch(
    spark, tmp_path, ids
):
    spark.conf.set("spark.sql.shuffle.partitions", "10")
    cluster_by_key(
        spark.range(40_000).selectExpr("id * 7919 % 40000 AS id"), ["id"]
    ).write.parquet(f"{tmp_path}/state")
    batch_df = spark.range(1).select(
        F.explode(F.lit(ids).cast("array<long>")).alias("id")
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/state").filter(
        build_key_range_filter(batch_df, "id")
    )
    assert sorted(row.id for row in filtered_df.collect()) == [
        key for key in ids if 0 <= key < 40_000
    ]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 12_000
