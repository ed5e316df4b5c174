"""Test that jobs avoid unnecessary reads and handle edge-case rows the same way as a full scan."""

from __future__ import annotations

import json

import pytest

from plenaria import Warehouse, open_database
from plenaria.operators.constraints import validate_rows
from plenaria.operators.spreading import plan_repartition
from plenaria.plans.writes.by_name import insert_by_name
from plenaria.plans.writes.feeds import ingest_admissions
from plenaria.plans.writes.load import load_database, load_mark
from plenaria.schema import CONSTRAINED_TABLES, get_parent_tables
from plenaria.session import MAX_TASK_ROWS_KEY
from plenaria.sources.warehouse import replace
from plenaria.streaming.admissions import stream_admission_gate
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.messy import write_messy_tables
from tests.support.reads import track_rows_read, record_file_scans
from tests.support.tables import follow_up, read_warehouse_rows, write_tables
from tests.test_spreading import TASK_ROWS, write_unskewed_tables, get_executed_plan

COMMITTEE = dict(committee_type="sc", committee_name="Papers")


def test_staged_inserts_are_partition_pruned_per_table(spark, tmp_path, monkeypatch):
    source = write_tables(
        tmp_path / "in", follow_ups=[follow_up(1, "insert", "committee", **COMMITTEE)]
    )
    scans = record_file_scans(spark, monkeypatch)
    assert_same_rows(
        insert_by_name(spark, source, tmp_path / "out"), [(1, "accepted", 1)]
    )

    insert_scans = [
        scan
        for target, scan in scans
        if "/scratch-" in target and "/scratch-" in scan and "fields#" in scan
    ]
    assert insert_scans
    assert not [scan for scan in insert_scans if "PartitionFilters: []" in scan]
    assert sum("follow_ups.parquet" in scan for _, scan in scans) == 1


def test_ids_are_assigned_in_one_step_and_each_parent_is_looked_up_once(
    spark, tmp_path, monkeypatch
):
    scans = record_file_scans(spark, monkeypatch)
    insert_by_name(spark, write_messy_tables(tmp_path / "in"), tmp_path / "out")
    staging_scans = [(target, scan) for target, scan in scans if "/scratch-" in target]

    parent_lookups = [
        scan
        for _, scan in staging_scans
        if "EqualTo(outcome,accepted)" in scan and "drawn_id#" in scan
    ]
    assert len(parent_lookups) == sum(
        len(get_parent_tables(table)) for table in CONSTRAINED_TABLES
    )
    id_assignment_targets = {
        target
        for target, scan in staging_scans
        if "filed_under#" in scan and "fields#" not in scan
    }
    assert len(id_assignment_targets) == 1


def test_parent_lookup_distinguishes_id_from_seq_with_same_value(spark, tmp_path):
    def make_organizer_insert(seq: int, **committee_ref) -> dict:
        return follow_up(
            seq,
            "insert",
            "organizer",
            first_name="Ada",
            last_name="Fen",
            street_number=1,
            **committee_ref,
        )

    log = [
        make_organizer_insert(1, committee_id=8),
        make_organizer_insert(2, committee_seq=3),
        follow_up(3, "insert", "committee", **COMMITTEE),
        make_organizer_insert(4, committee_id=3),
        make_organizer_insert(5),
        make_organizer_insert(10, committee_seq=7),
        make_organizer_insert(11, committee_seq=8, committee_id=7),
        make_organizer_insert(12, committee_seq=3, committee_id=7),
        make_organizer_insert(13, committee_id=8),
        make_organizer_insert(14, committee_id=7),
    ]
    source = write_tables(
        tmp_path / "in",
        committees=[dict(committee_id=7), dict(committee_id=None)],
        follow_ups=log,
    )
    outcomes_df = insert_by_name(spark, source, tmp_path / "out")
    assert sorted(
        row.seq for row in outcomes_df.filter("outcome = 'orphan'").collect()
    ) == [1, 2, 4, 5, 10, 11]
    stored_rows = read_warehouse_rows(spark, tmp_path / "out", "organizers")
    assert sorted(
        (row["organizer_id"], row["committee_id"]) for row in stored_rows
    ) == [(7, 8), (8, 8), (9, 7)]


def test_unknown_entities_and_duplicate_inserts_get_expected_outcomes(spark, tmp_path):
    # Unknown entity names, most of which are unsafe as partition directory names.
    unknown_entities = dict(
        enumerate(
            [
                "",
                "unknown",
                "Committee",
                "../a=b",
                "x" * 500,
                "__HIVE_DEFAULT_PARTITION__",
            ],
            10,
        )
    )
    log = [
        *[follow_up(1, "insert", "committee", **COMMITTEE)] * 2,
        *[follow_up(2, "insert", "committee", committee_type="sc", committee_name=None)]
        * 2,
        *(
            follow_up(3, "insert", "committee", committee_type=kind, committee_name="")
            for kind in ("sc", "lo")
        ),
        follow_up(4, "insert", None),
        *(follow_up(seq, "insert", entity) for seq, entity in unknown_entities.items()),
    ]
    outcomes_df = insert_by_name(
        spark, write_tables(tmp_path / "in", follow_ups=log), tmp_path / "out"
    )

    committee_outcomes = [
        (1, "accepted", 1),
        (2, "invalid", None),
        (3, "accepted", 3),
        (3, "accepted", 4),
    ]
    assert_same_rows(
        outcomes_df,
        [*committee_outcomes, *((seq, "malformed", None) for seq in unknown_entities)],
    )
    quarantined = [
        json.loads(entry["row"])
        for entry in read_warehouse_rows(spark, tmp_path / "out", "quarantine")
    ]
    assert sorted((row["seq"], row["entity"]) for row in quarantined) == [
        (2, "committee"),
        *unknown_entities.items(),
    ]


def test_log_without_inserts_returns_no_outcomes(spark, tmp_path):
    assert insert_by_name(
        spark, write_tables(tmp_path / "in"), tmp_path / "out"
    ).isEmpty()


@pytest.mark.parametrize(
    "n_rows, is_dealt", [(0, False), (500, False), (501, True), (6_000, True)]
)
def test_plan_repartition_scans_input_once(spark, n_rows, is_dealt):
    spark.conf.set(MAX_TASK_ROWS_KEY, "500")
    df, rows_read = track_rows_read(
        spark.range(0, n_rows, numPartitions=2).selectExpr("nullif(id, 7) AS key")
    )
    assert (plan_repartition(df, "key") is not None) == is_dealt
    assert rows_read.value == n_rows


def test_large_batch_is_sorted_once_for_key_and_participant_checks(spark, tmp_path):
    spark.conf.set(MAX_TASK_ROWS_KEY, str(TASK_ROWS))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    db = open_database(spark, write_unskewed_tables(tmp_path))
    validated_df = validate_rows(
        db["admissions"].filter("seq >= 300"),
        "admissions",
        db,
        db["admissions"].filter("seq < 300"),
    )
    assert get_executed_plan(validated_df).count("Sort [participant_id#") == 1


def test_admission_gate_quarantines_nulls_duplicates_and_orphans_without_reading_accepted_rows(
    spark, tmp_path, monkeypatch
):
    spark.conf.set(MAX_TASK_ROWS_KEY, str(TASK_ROWS))
    source = write_unskewed_tables(tmp_path)
    output = tmp_path / "out"
    scans = record_file_scans(spark, monkeypatch)
    assert_matches_sql(
        stream_admission_gate(spark, source, output), stream_admission_gate, source
    )

    outcomes_df = Warehouse(spark, output).read("ingest_admissions")
    assert_matches_sql(outcomes_df, ingest_admissions, source)
    rejected_df = outcomes_df.filter("outcome <> 'accepted'").select("seq", "outcome")
    assert_same_rows(
        Warehouse(spark, output).read("quarantine").select("row_id", "reason"),
        rejected_df,
    )
    assert [
        "PartitionFilters: []" in scan
        for target, scan in scans
        if "/quarantine/" in target
    ] == [False, False]


@pytest.mark.parametrize(
    "flags, admitted", [([], []), ([None, "yes"], []), (["", "S"], [0, 1])]
)
def test_admission_gate_handles_empty_all_rejected_and_all_accepted_batches(
    spark, tmp_path, flags, admitted
):
    rows = [
        dict(
            seq=seq,
            session_id=1,
            participant_id=seq,
            participant_flag=flag,
            keynote_flag="N",
        )
        for seq, flag in enumerate(flags)
    ]
    participants = [dict(participant_id=0), dict(participant_id=1)]
    source = write_tables(
        tmp_path / "in",
        sessions=[dict(session_id=1)],
        participants=participants,
        admissions=rows * 2,
    )
    stored_df = stream_admission_gate(spark, source, tmp_path / "out", batches=1)
    assert sorted(row.seq for row in stored_df.collect()) == admitted


def test_large_load_scans_admissions_at_most_seven_times(spark, tmp_path):
    spark.conf.set(MAX_TASK_ROWS_KEY, str(TASK_ROWS))
    source = write_unskewed_tables(tmp_path)
    db = open_database(spark, source)
    admissions_df, rows_read = track_rows_read(db["admissions"])
    assert_matches_sql(
        load_database(spark, db.with_tables(admissions=admissions_df)),
        load_database,
        source,
    )
    assert rows_read.value <= 7 * db["admissions"].count()


@pytest.mark.parametrize(
    "odd_rows, refused",
    [
        ([], []),
        (
            [(-9, None, 5), (-9, None, 5), (-8, 5, 5), (-7, 1, 1)],
            [(-9, "missing"), (-8, "orphan"), (-7, "orphan")],
        ),
        ([(-1, 1, 6), (3, 1, 5), (4, None, None)], [(3, "duplicate"), (4, "missing")]),
    ],
    ids=["all sound", "last one sound", "last one refused"],
)
def test_large_load_checks_foreign_keys_separately_and_records_high_water_mark(
    spark, tmp_path, odd_rows, refused
):
    rows = [(-2, 1, 5), (-1, 1, 6), (0, 2, 5), *odd_rows]
    source = write_tables(
        tmp_path / "in",
        sessions=[dict(session_id=1), dict(session_id=2)],
        participants=[dict(participant_id=5), dict(participant_id=6)],
        admissions=[
            dict(
                seq=seq,
                session_id=session_id,
                participant_id=participant_id,
                participant_flag="",
                keynote_flag="N",
            )
            for seq, session_id, participant_id in rows
        ],
    )
    db = open_database(spark, source)
    output = tmp_path / "out"
    load_progress = {
        load_mark(table): 0
        for table in (*CONSTRAINED_TABLES, "funders")
        if table != "admissions"
    }
    Warehouse(spark, output).commit(
        [replace(parent, db[parent]) for parent in get_parent_tables("admissions")],
        load_progress,
    )

    spark.conf.set(MAX_TASK_ROWS_KEY, "2")
    assert_same_rows(load_database(spark, source, output).drop("table_name"), refused)
    assert sorted(
        row["seq"] for row in read_warehouse_rows(spark, output, "admissions")
    ) == [-2, -1, 0]
    assert Warehouse(spark, output).progress(load_mark("admissions")) == max(
        seq for seq, *_ in rows
    )
