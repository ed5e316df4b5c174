"""Tests for schema validation on read, warehouse commits, and the scratch data location."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plenaria import Warehouse, open_database
from plenaria.plans.reports.figures import organizers_per_committee
from plenaria.sources.footers import SchemaMismatch, verify_schemas
from plenaria.sources.requests import as_requests, parse_requests
from plenaria.sources.scratch import materialize, get_shared_folder
from plenaria.sources.warehouse import append, remove, replace, upsert
from tests.support.compare import assert_same_rows
from tests.support.stops import stop_at_commit
from tests.support.tables import day


def create_key_value_df(spark, values: str):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, value)").coalesce(1)


@pytest.mark.parametrize("on_executors_above", [1, 32])
def test_schema_mismatch_reports_file_table_and_columns(
    spark, tmp_path, on_executors_above
):
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.threshold", on_executors_above
    )
    table_dir = tmp_path / "with space" / "funders.parquet"
    table_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"funder": ["a"], "budget": pa.array([1], pa.int32())}),
        table_dir / "sound.parquet",
    )
    pq.write_table(pa.table({"budget": ["much"]}), table_dir / "stray.parquet")
    with pytest.raises(
        SchemaMismatch,
        match="funders.budget is string, not int.*funders.funder is missing.*stray",
    ):
        verify_schemas(open_database(spark, table_dir.parent), ["funders"])


def test_verifies_schemas_on_hadoop_only_filesystem(spark, tmp_path):
    pq.write_table(pa.table({"funder": ["a"]}), tmp_path / "funders.parquet")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.footers.link./tables", tmp_path.as_uri()
    )
    with pytest.raises(SchemaMismatch, match="funders.budget is missing from viewfs:"):
        verify_schemas(open_database(spark, "viewfs://footers/tables"), ["funders"])


def test_query_accepts_dataframes_as_source(spark):
    tables = {
        "committees": spark.range(2).toDF("committee_id"),
        "organizers": spark.range(1).toDF("committee_id"),
    }
    assert_same_rows(
        organizers_per_committee(spark, tables).drop("message"), [(0, 1), (1, 0)]
    )


def test_rows_round_trip_through_requests(spark):
    df = spark.sql(
        "SELECT 1 AS seq, 7 AS venue_id, 250 AS cost, DATE '2024-03-01' AS start_date"
    )
    db = open_database(spark, {"requests": as_requests(df, "insert", "conference")})
    parsed_df = parse_requests(
        db, "insert", "conference", "venue_id", "cost", "start_date", "end_date"
    )
    assert_same_rows(parsed_df, [(1, 7, 250, day(1), None, False)])


def test_changes_apply_in_order_and_survive_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(
        [
            replace(
                "t",
                create_key_value_df(spark, "(1, 'a'), (2, 'b'), (3, 'c'), (NULL, 'n')"),
            )
        ]
    )
    warehouse.commit(
        [upsert("t", create_key_value_df(spark, "(2, 'B'), (4, 'D')"), ["key"])],
        {"job": 7},
    )
    removal = remove("t", create_key_value_df(spark, "(3, ''), (4, '')").select("key"))
    warehouse.commit([removal, append("t", create_key_value_df(spark, "(3, 'C')"))])
    expected = [(1, "a"), (2, "B"), (3, "C"), (None, "n")]

    reopened = Warehouse(spark, tmp_path)
    assert_same_rows(reopened.read("t"), expected)
    reopened.compact("t")
    assert_same_rows(reopened.read("t"), expected)
    assert all("/v4-" in path for path in reopened.read("t").inputFiles())
    assert reopened.progress("job") == 7


def test_auto_compacts_table_with_many_changes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(
        [
            upsert("t", create_key_value_df(spark, f"(1, {version})"), ["key"])
            for version in range(17)
        ]
    )
    assert_same_rows(warehouse.read("t"), [(1, 16)])
    assert all("/v2-" in path for path in warehouse.read("t").inputFiles())


def test_interrupted_commit_leaves_no_visible_changes(spark, tmp_path):
    Warehouse(spark, tmp_path).commit(
        [replace("t", create_key_value_df(spark, "(1, 'old')"))], {"job": 1}
    )
    with stop_at_commit(tmp_path, 2):
        new_df = create_key_value_df(spark, "(1, 'new')")
        Warehouse(spark, tmp_path).commit(
            [replace("t", new_df), replace("u", new_df)], {"job": 2}
        )

    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(warehouse.read("t"), [(1, "old")])
    assert "u" not in warehouse
    assert warehouse.progress("job") == 1


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.commit([], {"job": 1})
    with pytest.raises(FileExistsError):
        second_writer.commit([], {"job": 2})


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(get_shared_folder(spark).removeprefix("file:") in file for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
