"""Tests that large loads shuffle full rows only when those rows may violate a constraint."""

from __future__ import annotations

import pytest

from plenaria import Warehouse, open_database
from plenaria.operators.constraints import (
    _find_missing_ids,
    validate_rows,
    split_suspect_rows,
)
from plenaria.plans.writes.load import load_database, load_mark
from plenaria.schema import CONSTRAINED_TABLES
from plenaria.session import MAX_TASK_ROWS_KEY
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.messy import write_messy_tables
from tests.test_spreading import get_executed_plan


@pytest.mark.parametrize("table", ["admissions", "agenda"])
def test_split_avoids_shuffling_valid_rows_and_preserves_validation_results(
    spark, tmp_path, table
):
    db = open_database(spark, write_messy_tables(tmp_path))
    expected_df = validate_rows(db[table], table, db).select(
        *db[table].columns, "reason"
    )
    spark.conf.set(MAX_TASK_ROWS_KEY, "10")
    suspect_df, valid_df = split_suspect_rows(db[table], table, db)
    assert not valid_df.isEmpty()
    assert "Exchange hashpartitioning" not in get_executed_plan(valid_df)
    checked_df = validate_rows(suspect_df, table, db).select(*expected_df.columns)
    assert_same_rows(
        checked_df.unionByName(valid_df, allowMissingColumns=True), expected_df
    )


def test_find_missing_ids_is_exact_across_int64_range(spark):
    ids = [-(2**63), -(2**63) + 1, -65, -64, -1, 0, 63, 64, 2**63 - 1, 2**63 - 2]
    referenced_df = spark.createDataFrame(
        [(key,) for key in [*ids, *ids, None]], "id long"
    )
    existing_df = spark.createDataFrame(
        [(key,) for key in [*ids[1::2], 5, None]], "id long"
    )
    assert_same_rows(
        _find_missing_ids(referenced_df, existing_df), [(key,) for key in ids[::2]]
    )


def test_large_load_path_matches_small_load_path(spark, tmp_path):
    source = write_messy_tables(tmp_path / "in")
    load_database(spark, source, tmp_path / "small")
    spark.conf.set(MAX_TASK_ROWS_KEY, "5")
    assert_matches_sql(
        load_database(spark, source, tmp_path / "large"), load_database, source
    )
    small = Warehouse(spark, tmp_path / "small")
    large = Warehouse(spark, tmp_path / "large")
    for table in (*CONSTRAINED_TABLES, "quarantine"):
        assert_same_rows(large.read(table), small.read(table))
        assert large.progress(load_mark(table)) == small.progress(load_mark(table))
