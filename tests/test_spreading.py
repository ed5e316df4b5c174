"""Tests that tables too large for one task are repartitioned by row count without changing results."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from plenaria import open_database
from plenaria.catalog import discover_queries
from plenaria.operators.constraints import validate_rows
from plenaria.operators.spreading import plan_repartition, repartition_by_size
from plenaria.plans import facts
from plenaria.plans.learning.attendance import _get_conference_attributes
from plenaria.plans.writes.feeds import get_unprocessed_rows
from plenaria.session import MAX_TASK_ROWS_KEY
from plenaria.sources.warehouse import Warehouse, append
from tests.support.compare import assert_matches_sql, assert_same_rows, get_sql_path
from tests.support.messy import write_messy_tables
from tests.support.tables import read_tables, write_tables

N_ADMISSIONS, TASK_ROWS = 900, 150

PARTITION_KEYS = {
    "participant_day_clashes": "participant_id",
    "returning_participant_cohorts": "participant_id",
    "check_presence": "participant_id",
    "publish_conference_report": "participant_id",
    "conference_attendance": "participant_id",
    "attendance_notices": "participant_id",
    "attendance_by_city_and_year": "participant_id",
    "mean_age_for_conferences": "participant_id",
    "forecast_attendance": "participant_id",
    "approx_similar_audiences": "set_id",
    "mean_age_all_conferences": "participant_id",
    "top_institutions_per_conference": "participant_id",
    "update_key_restrict": "row_id",
    "sql_table_functions": "participant_id",
    "check_foreign_keys": "session_id",
}


def write_unskewed_tables(base_dir: Path) -> Path:
    """Write the messy tables with unskewed synthetic admissions containing duplicates, nulls, orphans and overlong flags."""
    tables = read_tables(write_messy_tables(base_dir / "messy"))
    rng = Random(1)
    choices = {
        "session_id": [None, -1, *(row["session_id"] for row in tables["sessions"])],
        "participant_id": [
            None,
            -1,
            *(row["participant_id"] for row in tables["participants"][:24]),
        ],
        "participant_flag": ["S", "si", "N", "no  ", "yes", None],
        "keynote_flag": ["S", "N"],
        "admitted_at": [datetime(2024, 1, 1), None],
    }
    rows = [
        {"seq": seq}
        | {column: rng.choice(values) for column, values in choices.items()}
        for seq in range(N_ADMISSIONS)
    ]
    return write_tables(base_dir / "busy", **tables | {"admissions": rows + rows[::9]})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n_rows", [3_000, 12_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, n_rows):
    spark.conf.set(MAX_TASK_ROWS_KEY, "500")
    partition_sizes_df = (
        repartition_by_size(spark.range(n_rows), "id")
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == n_rows
    assert max_partition_rows < 600


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_skips_repartition_on_skewed_key(spark, hot):
    spark.conf.set(MAX_TASK_ROWS_KEY, "500")
    assert (
        plan_repartition(
            spark.range(6_000).selectExpr(f"if(id % 2 = 0, {hot}, id) AS key"), "key"
        )
        is None
    )


@pytest.mark.parametrize("name", PARTITION_KEYS)
def test_query_repartitions_admissions_without_changing_result(
    spark, tmp_path, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if writer._df.sparkSession is spark:
            plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    spark.conf.set(MAX_TASK_ROWS_KEY, str(TASK_ROWS))
    query = discover_queries()[name]
    source = write_unskewed_tables(tmp_path)
    result_df = query(spark, source)
    assert re.search(
        rf"{PARTITION_KEYS[name]}#\d+L, \d+\), REPARTITION_BY_NUM",
        "\n".join([*plans, get_executed_plan(result_df)]),
    )
    if get_sql_path(query).exists():
        assert_matches_sql(result_df, query, source)
    else:
        assert_same_rows(result_df, query(spark.newSession(), source))


@pytest.mark.parametrize("with_stored", [False, True])
@pytest.mark.parametrize("table", ["admissions", "conference_links"])
def test_repartitioning_by_parent_key_preserves_validation_results(
    spark, tmp_path, table, with_stored
):
    db = open_database(spark, write_unskewed_tables(tmp_path))
    incoming_df = db[table].filter("seq % 3 > 0")
    stored_df = db[table].filter("seq % 3 = 0") if with_stored else None
    baseline_df = validate_rows(incoming_df, table, db, stored_df)
    spark.conf.set(MAX_TASK_ROWS_KEY, str(incoming_df.count() - 1))
    repartitioned_df = validate_rows(incoming_df, table, db, stored_df)
    assert "REPARTITION_BY_NUM" in get_executed_plan(repartitioned_df)
    assert sorted(repartitioned_df.dtypes) == sorted(baseline_df.dtypes)
    assert_same_rows(repartitioned_df.select(*baseline_df.columns), baseline_df)


def test_batch_joins_processed_rows_only_when_they_overlap(spark, tmp_path):
    db = open_database(spark, {"admissions": spark.range(5, 9).toDF("seq")})
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit([append("gate", spark.range(5).toDF("seq"))], {"gate": 4})
    assert "Join" not in get_executed_plan(
        get_unprocessed_rows(db, warehouse, "admissions", "gate")
    )
    warehouse.commit([append("gate", spark.range(6, 8).toDF("seq"))])
    assert_same_rows(
        get_unprocessed_rows(db, warehouse, "admissions", "gate"), [(5,), (8,)]
    )


def test_stream_admission_gate_matches_sql_for_large_batches(spark, tmp_path):
    spark.conf.set(MAX_TASK_ROWS_KEY, str(TASK_ROWS))
    query = discover_queries()["stream_admission_gate"]
    source = write_unskewed_tables(tmp_path)
    assert_matches_sql(query(spark, source), query, source)


def test_large_load_shuffles_admissions_once_per_parent_table(spark, tmp_path):
    spark.conf.set(MAX_TASK_ROWS_KEY, str(TASK_ROWS))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    query = discover_queries()["load_database"]
    source = write_unskewed_tables(tmp_path)
    db = open_database(spark, source)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_executed_plan(validate_rows(db["admissions"], "admissions", db)),
    )
    assert sorted(shuffle_keys) == [
        "_parent",
        "_parent",
        "participant_id",
        "session_id",
    ]
    assert_matches_sql(query(spark, source), query, source)


def test_admissions_to_sessions_join_keeps_partitions_small(spark):
    spark.conf.set(MAX_TASK_ROWS_KEY, "500")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    admissions_df = spark.range(12_000).selectExpr(
        "id % 6000 AS session_id", "id AS participant_id"
    )
    db = open_database(spark, {"admissions": admissions_df})
    joined_df = facts.join_admissions_to_sessions(
        db, spark.range(6_000).toDF("session_id")
    )
    total_rows, max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert total_rows == 12_000
    assert max_partition_rows < 650


def test_forecast_aggregates_agenda_after_single_repartition(spark, tmp_path):
    db = open_database(spark, write_messy_tables(tmp_path))
    baseline_df = _get_conference_attributes(db)
    spark.conf.set(MAX_TASK_ROWS_KEY, str(db["agenda"].count() - 1))
    repartitioned_df = _get_conference_attributes(db)
    assert re.search(
        r"session_id#\d+L, \d+\), REPARTITION_BY_NUM",
        get_executed_plan(repartitioned_df),
    )
    assert "hashpartitioning(entry_id" not in get_executed_plan(repartitioned_df)
    assert_same_rows(repartitioned_df, baseline_df)


def test_visit_partitions_stay_small_with_skewed_participant(spark):
    spark.conf.set(MAX_TASK_ROWS_KEY, "500")
    tables = {
        "admissions": spark.range(6_000).selectExpr(
            "id div 2 AS session_id", "id % 2 * id AS participant_id"
        ),
        "sessions": spark.range(3_000).selectExpr(
            "id AS session_id", "id AS conference_id"
        ),
        "conferences": spark.range(3_000).toDF("conference_id"),
    }
    partition_sizes_df = (
        facts.get_visits(open_database(spark, tables))
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 6_000
    assert max_partition_rows < 650


def test_institutions_are_counted_and_ranked_after_single_repartition(spark):
    spark.conf.set(MAX_TASK_ROWS_KEY, "500")
    tables = {
        "admissions": spark.range(2_000).selectExpr(
            "id % 500 AS session_id", "id AS participant_id"
        ),
        "participants": spark.range(2_000).selectExpr(
            "id AS participant_id", "if(id < 500, 'A', 'B') AS institution"
        ),
        "sessions": spark.range(500).selectExpr(
            "id AS session_id", "id AS conference_id"
        ),
        "conferences": spark.range(500).toDF("conference_id"),
    }
    ranked_df = discover_queries()["top_institutions_per_conference"](spark, tables)
    assert "ENSURE_REQUIREMENTS" not in get_executed_plan(ranked_df)
    expected_rankings = [(1, "b", 3, 0.75), (2, "a", 1, 0.25)]
    assert_same_rows(
        ranked_df,
        [
            (conference_id, *ranking)
            for conference_id in range(500)
            for ranking in expected_rankings
        ],
    )


def test_sql_table_functions_repartition_chair_counts_by_conference(spark, tmp_path):
    query = discover_queries()["sql_table_functions"]
    source = write_messy_tables(tmp_path)
    spark.conf.set(
        MAX_TASK_ROWS_KEY, str(open_database(spark, source)["sessions"].count() - 1)
    )
    result_df = query(spark, source)
    assert re.search(
        r"hashpartitioning\(conference_id#\d+L, \d+\), REPARTITION_BY_NUM",
        get_executed_plan(result_df),
    )
    assert_matches_sql(result_df, query, source)
