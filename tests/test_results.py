"""Test every exact query against its reference SQL, and order-dependent queries against a row-by-row model too."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from plenaria.catalog import discover_queries
from plenaria.plans.planning.schedule import session_programme
from plenaria.plans.rules import gates
from plenaria.plans.writes import cascades
from plenaria.streaming.admissions import stream_daily_admissions
from tests.support import models
from tests.support.compare import assert_matches_sql, assert_same_rows, get_sql_path
from tests.support.messy import write_messy_tables
from tests.support.tables import (
    enable_production_settings,
    force_skew_handling,
    read_tables,
    get_sample_folder,
)


def name_of(query: Callable) -> str:
    return query.__name__


def assert_matches_model(spark, query: Callable, source: Path) -> None:
    expected = getattr(models, query.__name__)(read_tables(source))
    assert_same_rows(query(spark, source).drop("conference_id"), expected)


QUERIES_WITH_SQL = [
    query
    for query in reversed(discover_queries().values())
    if get_sql_path(query).exists()
]
PRODUCTION_MODE_QUERIES = [
    query
    for query in QUERIES_WITH_SQL
    if query.__module__.split(".")[-2] in ("reports", "rules")
]
ORDER_DEPENDENT_QUERIES = [
    gates.gate_budget,
    gates.derive_hostings,
    gates.gate_venue_booking,
]
QUERIES_WITH_MODEL = [
    *ORDER_DEPENDENT_QUERIES,
    cascades.apply_deletes,
    cascades.apply_key_changes,
]


@pytest.mark.parametrize("query", ORDER_DEPENDENT_QUERIES, ids=name_of)
def test_skew_handling_preserves_order_dependent_results(spark, tmp_path, query):
    force_skew_handling(spark, serial_rows=8)
    assert_matches_model(spark, query, write_messy_tables(tmp_path, seed=2))


@pytest.mark.parametrize("query", QUERIES_WITH_MODEL, ids=name_of)
def test_matches_model_on_messy_data(spark, tmp_path, query):
    assert_matches_model(spark, query, write_messy_tables(tmp_path, seed=6))


@pytest.mark.parametrize("query", ORDER_DEPENDENT_QUERIES, ids=name_of)
def test_matches_model_on_sample_data(spark, query):
    assert_matches_model(
        enable_production_settings(spark), query, get_sample_folder("sf0.001")
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=name_of)
def test_matches_sql_on_messy_data(spark, tmp_path, query):
    assert_matches_sql(query(spark, write_messy_tables(tmp_path)), query, tmp_path)


@pytest.mark.parametrize("query", PRODUCTION_MODE_QUERIES, ids=name_of)
def test_matches_sql_with_aqe_and_codegen_enabled(spark, tmp_path, query):
    assert_matches_sql(
        query(enable_production_settings(spark), write_messy_tables(tmp_path)),
        query,
        tmp_path,
    )
