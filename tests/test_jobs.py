"""Tests for the warehouse output of write jobs, including failure recovery, reruns and incremental ingestion."""

from __future__ import annotations

import json

import pytest

from plenaria import Warehouse
from plenaria.plans.networks.duplicates import merge_duplicate_participants
from plenaria.plans.reports.publish import publish_conference_report
from plenaria.plans.writes.cascades import apply_deletes, apply_key_changes
from plenaria.plans.writes.feeds import ingest_admissions, ingest_agenda
from plenaria.plans.writes.load import load_database
from plenaria.plans.writes.rows import append_rows, update_rows
from plenaria.schema import CONSTRAINED_TABLES
from tests.support import models
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    get_sql_path,
)
from tests.support.messy import write_messy_tables
from tests.support.stops import stop_at_commit
from tests.support.tables import (
    day,
    read_tables,
    request,
    read_warehouse_rows,
    write_tables,
)

VALID_SESSION_TABLES = dict(
    venues=[dict(venue_id=1, street="Elm Row", street_number=1, city="Arden")],
    coordinators=[
        dict(coordinator_id=1, first_name="Ada", last_name="Fen", birth_date=day(-9000))
    ],
    conferences=[
        dict(
            conference_id=1,
            description="",
            funder="",
            cost=0,
            start_date=day(1),
            end_date=day(1),
            venue_id=1,
        )
    ],
    sessions=[
        dict(
            session_id=1,
            session_date=day(1),
            session_time="09:00",
            conference_id=1,
            coordinator_id=1,
        )
    ],
)


def test_interrupted_load_resumes_and_produces_valid_database(spark, tmp_path):
    source = write_messy_tables(tmp_path / "in", seed=3)
    output = tmp_path / "out"
    with stop_at_commit(output, 2):
        load_database(spark, source, output)
    assert_matches_sql(load_database(spark, source, output), load_database, source)

    raw = read_tables(source)
    quarantine = read_warehouse_rows(spark, output, "quarantine")
    loaded = {
        table: read_warehouse_rows(spark, output, table) for table in CONSTRAINED_TABLES
    }
    for table in CONSTRAINED_TABLES:
        rejected = [
            json.loads(entry["row"])
            for entry in quarantine
            if entry["table_name"] == table
        ]
        ids = sorted(
            models.get_primary_key(table, row) for row in [*loaded[table], *rejected]
        )
        assert ids == [models.get_primary_key(table, row) for row in raw[table]]
    assert max(len(venue["street"]) for venue in loaded["venues"]) <= 30
    assert (
        run_sql(
            write_tables(tmp_path / "again", **loaded),
            get_sql_path(load_database).read_text(),
        )
        == []
    )


def test_deletes_cascade_unless_restricted(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        conferences=[dict(conference_id=1), dict(conference_id=2)],
        sessions=[
            dict(session_id=10, conference_id=1),
            dict(session_id=20, conference_id=2),
        ],
        agenda=[dict(entry_id=1, kind="talk", session_id=20)],
        conference_links=[
            dict(seq=seq, kind="hosting", conference_id=seq) for seq in (1, 1, 2)
        ],
        requests=[
            request(seq, "delete", "conference", conference_id=seq) for seq in (1, 2, 3)
        ],
    )
    deleted = apply_deletes(spark, source, tmp_path)

    assert_same_rows(
        deleted,
        [("conferences", 1, 1), ("sessions", 10, 1), ("conference_links", 1, 1)],
    )
    for table in ("conferences", "sessions", "conference_links"):
        assert [
            row["conference_id"] for row in read_warehouse_rows(spark, tmp_path, table)
        ] == [2]
    rejected = Warehouse(spark, tmp_path).read("quarantine").select("row_id", "reason")
    assert_same_rows(rejected, [(2, "blocked"), (3, "not_found")])


def test_key_changes_cascade_only_to_foreign_keys_used_by_row_kind(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        organizers=[dict(organizer_id=1)],
        conferences=[dict(conference_id=1), dict(conference_id=2)],
        conference_links=[
            dict(seq=1, kind="hosting", conference_id=1, organizer_id=1),
            dict(seq=2, kind="assignment", conference_id=2, organizer_id=1),
        ],
        requests=[
            request(1, "rekey", "conference", conference_id=1, new_conference_id=11),
            request(2, "rekey", "conference", conference_id=2, new_conference_id=22),
            request(3, "rekey", "organizer", organizer_id=1, new_organizer_id=2**40),
        ],
    )
    outcomes = apply_key_changes(spark, source, tmp_path).select("seq", "outcome")

    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(outcomes, [(1, "applied"), (2, "blocked"), (3, "applied")])
    assert_same_rows(
        warehouse.read("conferences").select("conference_id"), [(11,), (2,)]
    )
    assert_same_rows(
        warehouse.read("conference_links").select("conference_id", "organizer_id"),
        [(11, 1), (2, 2**40)],
    )


def test_rejected_admission_does_not_block_later_admission(spark, tmp_path):
    defaults = dict(session_id=1, participant_id=1, keynote_flag="")
    source = write_tables(
        tmp_path / "in",
        sessions=[dict(session_id=1)],
        participants=[dict(participant_id=1)],
        admissions=[
            dict(seq=seq, participant_flag=flag, **defaults)
            for seq, flag in enumerate(["yes", "Si  ", "No"])
        ],
    )
    outcomes = ingest_admissions(spark, source, tmp_path)
    assert_same_rows(
        outcomes, [(0, "too_long", None), (1, "accepted", 1), (2, "duplicate", 1)]
    )
    assert [
        row["participant_flag"]
        for row in read_warehouse_rows(spark, tmp_path, "admissions")
    ] == ["Si"]


def test_ingestion_skips_rows_already_validated_by_load(spark, tmp_path):
    talks = [
        dict(entry_id=number, kind="talk", session_id=1, description="")
        for number in (1, 2, 3, 4)
    ]
    talks[2]["description"] = None
    initial, full = (
        write_tables(tmp_path / str(size), agenda=talks[:size], **VALID_SESSION_TABLES)
        for size in (3, 4)
    )
    assert_same_rows(
        load_database(spark, initial, tmp_path), [("agenda", 3, "missing")]
    )
    assert_same_rows(ingest_agenda(spark, full, tmp_path), [(4, "accepted")])
    assert sorted(
        row["entry_id"] for row in read_warehouse_rows(spark, tmp_path, "agenda")
    ) == [1, 2, 4]


def test_ingestion_validates_raw_rows_copied_by_another_job(spark, tmp_path):
    flags = dict(participant_flag="No", keynote_flag="No")
    feed = [
        dict(seq=seq, session_id=1, participant_id=key, **flags)
        for seq, key in enumerate([1, 2, None, 1, 3, 3])
    ]
    tables = dict(
        sessions=[dict(session_id=1)],
        participants=[dict(participant_id=key) for key in (1, 2, 3)],
        requests=[request(1, "delete", "participant", participant_id=2)],
    )
    apply_deletes(
        spark, write_tables(tmp_path / "five", admissions=feed[:5], **tables), tmp_path
    )
    ingest_admissions(
        spark, write_tables(tmp_path / "two", admissions=feed[:2], **tables), tmp_path
    )
    outcomes = ingest_admissions(
        spark, write_tables(tmp_path / "all", admissions=feed, **tables), tmp_path
    )

    expected = [
        "accepted",
        "unknown_participant",
        "missing",
        "duplicate",
        "accepted",
        "duplicate",
    ]
    assert_same_rows(outcomes.drop("kept_seq"), enumerate(expected))
    assert sorted(
        row["seq"] for row in read_warehouse_rows(spark, tmp_path, "admissions")
    ) == [0, 4]


def test_merge_duplicate_participants_is_idempotent(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        participants=[
            dict(participant_id=key, email="a@example.test") for key in (1, 2)
        ],
    )
    for _ in range(2):
        assert_same_rows(
            merge_duplicate_participants(spark, source, tmp_path),
            [(1, 1, 2, 0), (2, 1, 2, 0)],
        )


@pytest.mark.parametrize("stopped", [False, True])
def test_report_is_overwritten_atomically(spark, tmp_path, stopped):
    old, new = (
        write_tables(
            tmp_path / str(cost), conferences=[dict(conference_id=1, cost=cost)]
        )
        for cost in (10, 20)
    )
    publish_conference_report(spark, old, tmp_path)
    if stopped:
        with stop_at_commit(tmp_path, 2):
            publish_conference_report(spark, new, tmp_path)
    else:
        publish_conference_report(spark, new, tmp_path)
    assert [
        row["total_cost"]
        for row in read_warehouse_rows(spark, tmp_path, "conference_report")
    ] == [10 if stopped else 20]


def test_append_rows_matches_columns_by_name_and_casts_to_schema(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        committees=[dict(committee_id=3)],
        organizers=[dict(organizer_id=40)],
    )
    records = [
        (1, "Ada", "Fen", " +7", "3"),
        (2, "Eli", "Fen", "n/a", "3"),
        (3, "Gus", "Fen", "7", "4"),
    ]
    input_df = spark.createDataFrame(
        records, ["seq", "first_name", "last_name", "street_number", "committee_id"]
    )

    outcomes = append_rows(spark, source, "organizers", input_df, tmp_path)
    assert_same_rows(
        outcomes, [(1, "accepted", 41), (2, "unreadable", None), (3, "orphan", None)]
    )
    appended_df = (
        Warehouse(spark, tmp_path).read("organizers").filter("organizer_id > 40")
    )
    assert_same_rows(appended_df, [(41, "Ada", 7, "Fen", None, None, None, 3)])
    with pytest.raises(ValueError, match="takes no values for.*committee_id"):
        append_rows(spark, source, "participants", input_df, tmp_path)


def test_update_rows_revalidates_constraints(spark, tmp_path):
    venues = [
        dict(venue_id=number, street="Elm Row", street_number=number, city="Arden")
        for number in (1, 2, 3)
    ]
    updates = [
        (1, 1, 8),
        (2, 1, 9),
        (3, 2, 3),
        (4, 3, 1000),
        (5, 4, 4),
        (6, 3, 2),
        (7, 2, 8),
        (8, 3, 2),
        (9, 1, 8),
    ]
    updates_df = spark.createDataFrame(updates, ["seq", "venue_id", "street_number"])

    outcomes = update_rows(
        spark,
        write_tables(tmp_path / "in", venues=venues),
        "venues",
        updates_df,
        tmp_path,
    )
    expected = [
        "applied",
        "applied",
        "duplicate",
        "check",
        "not_found",
        "duplicate",
        "applied",
        "applied",
        "duplicate",
    ]
    assert [row.outcome for row in sorted(outcomes.collect())] == expected
    assert sorted(
        row["street_number"] for row in read_warehouse_rows(spark, tmp_path, "venues")
    ) == [2, 8, 9]


def test_partial_updates_accumulate_and_rejected_updates_have_no_effect(
    spark, tmp_path
):
    participants = [
        dict(participant_id=1, first_name="Ada", last_name="Fen", street_number=1),
        dict(participant_id=2, first_name="Eli", street_number=1),
    ]
    updates = [
        (1, 1, "a@example.test", None, None, "applied"),
        (2, 1, None, "Dr", None, "applied"),
        (3, 1, "b@example.test", "x" * 31, None, "too_long"),
        (4, 2, "c@example.test", None, None, "missing"),
        (5, 2, None, None, "Gus", "applied"),
        (6, 2, None, "Prof", None, "applied"),
    ]
    updates_df = spark.createDataFrame(
        updates, ["seq", "participant_id", "email", "title", "last_name", "outcome"]
    )
    source = write_tables(tmp_path / "in", participants=participants)

    outcomes = update_rows(
        spark, source, "participants", updates_df.drop("outcome"), tmp_path
    )
    assert_same_rows(outcomes, updates_df.select("seq", "participant_id", "outcome"))
    result_df = (
        Warehouse(spark, tmp_path)
        .read("participants")
        .select("last_name", "email", "title")
    )
    assert_same_rows(
        result_df, [("Fen", "a@example.test", "Dr"), ("Gus", None, "Prof")]
    )
