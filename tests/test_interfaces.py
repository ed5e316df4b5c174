"""Tests for the SQL function, rule set and CLI entry points."""

from __future__ import annotations

from datetime import date

import pytest

from plenaria import Warehouse, open_database
from plenaria.cli import main
from plenaria.plans.reports.presence import check_presence
from plenaria.plans.reports.sql_functions import (
    register_scalar_functions,
    register_table_functions,
)
from plenaria.plans.rules.assertions import RulesBroken, assert_rules
from plenaria.sources.feeds import Inbox
from plenaria.sources.requests import get_presence_requests
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.messy import write_messy_tables
from tests.support.tables import day, read_warehouse_rows, write_tables

HOUSE_RULES = {"sponsored": lambda db, _: db["conferences"].filter("sponsor IS NULL")}

SINGLE_CONFERENCE_TABLES = dict(
    conferences=[dict(conference_id=1, cost=100)],
    coordinators=[dict(coordinator_id=4, last_name="Fen", birth_date=date(2023, 6, 1))],
    participants=[dict(participant_id=9, email="", birth_date=date(2000, 1, 2))],
    sessions=[
        dict(session_id=key, conference_id=1, coordinator_id=4, session_date=day(1))
        for key in (1, 2)
    ],
    agenda=[
        dict(entry_id=cost, kind="extra", session_id=1, cost=cost) for cost in (10, 20)
    ],
    admissions=[
        dict(
            seq=key,
            session_id=key,
            participant_id=9,
            participant_flag="Sì",
            keynote_flag="",
        )
        for key in (1, 2)
    ],
)


def test_scalar_functions_accept_literals(spark, tmp_path):
    register_scalar_functions(spark, write_tables(tmp_path, **SINGLE_CONFERENCE_TABLES))
    result = spark.sql(
        "SELECT total_cost(1), attendance(1), flagged_admissions(1), total_cost(2), attendance(NULL)"
    )
    assert_same_rows(result, [(130, 1, 2, 0, 0)])


def test_table_functions_accept_literals(spark, tmp_path):
    register_table_functions(spark, write_tables(tmp_path, **SINGLE_CONFERENCE_TABLES))
    absent_message = "Il partecipante 9 non risulta registrato alla conferenza 1 nella data 2024-03-02"
    assert_same_rows(
        spark.sql("SELECT last_name, n_sessions FROM busiest_coordinator(1)"),
        [("Fen", 2)],
    )
    assert_same_rows(
        spark.sql("SELECT * FROM mean_age(1) UNION ALL SELECT * FROM mean_age(2)"),
        [(1, 23.0)],
    )
    assert_same_rows(
        spark.sql("SELECT * FROM presence(9, 1, DATE '2024-03-02')"),
        [(False, absent_message)],
    )


def test_presence_function_supports_lateral_join(spark, tmp_path):
    db = open_database(spark, write_messy_tables(tmp_path))
    register_table_functions(spark, db)
    query = "SELECT * FROM {asked} AS q JOIN LATERAL presence(q.participant_id, q.conference_id, q.on_date)"
    assert_matches_sql(
        spark.sql(query, asked=get_presence_requests(db)), check_presence, tmp_path
    )


def test_strict_mode_reports_violated_rules_and_writes_nothing(spark, tmp_path):
    source = write_tables(tmp_path / "in", **SINGLE_CONFERENCE_TABLES)
    output = tmp_path / "out"
    with pytest.raises(RulesBroken, match=r"broken rules: sponsored \(1\)$"):
        assert_rules(
            spark,
            source,
            output,
            ["no_admission", "sponsored"],
            strict=True,
            custom_rules=HOUSE_RULES,
        )
    assert not output.exists()
    with pytest.raises(ValueError, match="unknown rules"):
        assert_rules(spark, source, rules=["sponsored"])


def test_cli_runs_selected_rules_with_as_of_date(spark, tmp_path):
    source = write_tables(tmp_path / "in", **SINGLE_CONFERENCE_TABLES)
    output = tmp_path / "out"
    command = [
        "assert_rules",
        f"--input={source}",
        f"--output={output}",
        f"--custom-rules={__name__}:HOUSE_RULES",
    ]
    assert (
        main([*command, "--strict", "--as-of=2023-05-31", "--rules", "check"], spark)
        == 1
    )
    assert main([*command, "--rules", "check", "sponsored"], spark) == 0
    assert_same_rows(
        Warehouse(spark, output).read("rule_report"),
        [("check", 0, True), ("sponsored", 1, False)],
    )


def test_cli_writes_result_to_table_named_after_query(spark, tmp_path):
    source = write_tables(tmp_path / "in", **SINGLE_CONFERENCE_TABLES)
    assert (
        main(
            ["conference_total_cost", f"--input={source}", f"--output={tmp_path}"],
            spark,
        )
        == 0
    )
    assert_same_rows(
        Warehouse(spark, tmp_path).read("conference_total_cost"), [(1, 130, 230)]
    )


def test_cli_follow_ingests_from_inbox(spark, tmp_path):
    source = write_tables(tmp_path / "in", **SINGLE_CONFERENCE_TABLES)
    inbox = tmp_path / "inbox"
    Inbox(spark, inbox, "admissions").deliver(
        open_database(spark, source)["admissions"]
    )
    path_args = [f"--input={source}", f"--inbox={inbox}", f"--output={tmp_path}"]
    assert main(["follow", "ingest_admissions", *path_args], spark) == 0
    assert len(read_warehouse_rows(spark, tmp_path, "admissions")) == 2
