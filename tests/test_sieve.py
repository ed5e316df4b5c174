"""Test that the Bloom prefilter excludes most rows from a shuffle, but never a row that could match."""

from __future__ import annotations

from pyspark.sql import functions as F

from plenaria import open_database
from plenaria.operators.sieve import BloomPrefilter
from plenaria.plans.replay.effects import _split_untouched_rows
from plenaria.plans.writes.load import load_database
from plenaria.session import MAX_TASK_ROWS_KEY
from tests.support.compare import assert_same_rows
from tests.support.messy import write_messy_tables
from tests.test_replay import assert_replay_matches_model


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-2_000, 2_000).selectExpr("int(nullif(id, 0)) AS key")
    key_predicate = "key IS NULL OR key % 20 = 0"
    candidates_df, unmatched_df = BloomPrefilter(
        df.filter(key_predicate).select(F.col("key").cast("long"))
    ).split(df, "key")
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter(key_predicate).isEmpty()
    assert candidates_df.count() < 300


def test_split_selects_all_touched_rows_and_few_others(spark):
    spark.conf.set(MAX_TASK_ROWS_KEY, "100")
    db = open_database(spark, {"admissions": spark.range(2_000).toDF("seq")})
    touched_df = spark.range(20).selectExpr(
        "'admissions' AS table_name", "id AS row_id"
    )
    affected, untouched = _split_untouched_rows(db, ["admissions"], touched_df)
    assert affected["admissions"].filter("seq < 20").count() == 20
    assert untouched["admissions"].count() > 1_900


def test_replay_with_prefilters_matches_sequential_model(spark, tmp_path):
    source = write_messy_tables(tmp_path / "in", seed=5, n_requests=200)
    output = tmp_path / "out"
    load_database(spark, source, output)
    spark.conf.set(MAX_TASK_ROWS_KEY, "10")
    assert_replay_matches_model(spark, source, output)
