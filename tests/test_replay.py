"""Test that replaying the request log produces the same state as applying the requests sequentially."""

from __future__ import annotations

from pathlib import Path

from plenaria import Warehouse, open_database
from plenaria.operators.frames import run_concurrently
from plenaria.plans.replay.job import replay_request_log
from plenaria.plans.writes.load import load_database, load_mark
from plenaria.schema import CONSTRAINED_TABLES
from plenaria.sources.warehouse import replace
from tests.support.compare import assert_same_rows
from tests.support.messy import write_messy_tables
from tests.support.replay_model import ReplayModel
from tests.support.tables import (
    force_skew_handling,
    day,
    read_tables,
    request,
    read_warehouse_rows,
    write_tables,
)


def assert_replay_matches_model(spark, source: Path, output: Path) -> list[str]:
    """Replay onto the tables in ``output``, compare with the reference model, and return the outcomes in order."""
    tables = read_tables(source) | {
        table: read_warehouse_rows(spark, output, table) for table in CONSTRAINED_TABLES
    }
    expected = ReplayModel(tables).run()

    assert_same_rows(replay_request_log(spark, source, output), expected)
    warehouse = Warehouse(spark, output)
    for table in CONSTRAINED_TABLES:
        stored_df = (
            warehouse.read(table).drop("seq")
            if table == "conference_links"
            else warehouse.read(table)
        )
        assert_same_rows(
            stored_df,
            [
                tuple(row[column] for column in stored_df.columns)
                for row in tables[table]
            ],
        )
    return [outcome for _, _, _, outcome, *_ in expected]


def test_hot_keys_split_batch_without_changing_results(spark, tmp_path):
    source = write_messy_tables(tmp_path / "in", seed=5, n_requests=500)
    output = tmp_path / "out"
    load_database(spark, source, output)
    version_before = Warehouse(spark, output).version
    force_skew_handling(spark, group_rows=100, serial_rows=45)

    assert_replay_matches_model(spark, source, output)
    assert Warehouse(spark, output).version > version_before + 1


def test_replay_handles_cross_table_dependencies_and_is_idempotent(spark, tmp_path):
    def make_conference(venue_id: int, cost: int) -> dict:
        return dict(
            venue_id=venue_id,
            cost=cost,
            funder="Fund",
            description="New",
            start_date=day(1),
            end_date=day(2),
        )

    address = dict(street="Elm Row", street_number=1, city="Arden")
    time_slot = dict(session_date=day(1), session_time="09:00:00")
    scenario = [
        ("delete", "session", dict(session_id=1), "blocked"),
        (
            "presence",
            "participant",
            dict(participant_id=1, conference_id=1, on_date=day(1)),
            "present",
        ),
        (
            "rekey",
            "participant",
            dict(participant_id=1, new_participant_id=2),
            "applied",
        ),
        (
            "presence",
            "participant",
            dict(participant_id=1, conference_id=1, on_date=day(1)),
            "absent",
        ),
        ("delete", "participant", dict(participant_id=2), "applied"),
        ("rekey", "conference", dict(conference_id=1, new_conference_id=7), "blocked"),
        ("delete", "session", dict(session_id=1), "applied"),
        ("rekey", "conference", dict(conference_id=1, new_conference_id=7), "applied"),
        (
            "insert",
            "session",
            dict(conference_id=7, coordinator_id=1, **time_slot),
            "accepted",
        ),
        ("rekey", "conference", dict(conference_id=7, new_conference_id=8), "blocked"),
        ("insert", "conference", make_conference(1, 50), "over_budget"),
        ("insert", "conference", make_conference(1, 5), "venue_clash"),
        ("delete", "venue", dict(venue_id=1), "blocked"),
        ("delete", "conference", dict(conference_id=7), "applied"),
        ("insert", "venue", address, "duplicate"),
        ("delete", "venue", dict(venue_id=1), "applied"),
        ("insert", "venue", address, "accepted"),
        ("insert", "conference", make_conference(1, 50), "invalid"),
        ("rekey", "venue", dict(venue_id=2, new_venue_id=1), "applied"),
        ("insert", "conference", make_conference(1, 50), "accepted"),
        ("delete", "venue", dict(venue_id=1), "blocked"),
    ]
    source = write_tables(
        tmp_path / "in",
        venues=[
            dict(venue_id=1, **address),
            dict(venue_id=2, **address) | {"street_number": 2},
        ],
        funders=[dict(funder="Fund", budget=100)],
        coordinators=[dict(coordinator_id=1)],
        participants=[dict(participant_id=1)],
        conferences=[dict(conference_id=1, **make_conference(1, 90))],
        sessions=[dict(session_id=1, conference_id=1, coordinator_id=1, **time_slot)],
        conference_links=[dict(seq=1, kind="hosting", conference_id=1, venue_id=2)],
        admissions=[dict(seq=1, session_id=1, participant_id=1)],
        requests=[
            request(seq, verb, entity, **payload)
            for seq, (verb, entity, payload, _) in enumerate(scenario)
        ],
    )
    output = tmp_path / "out"
    db = open_database(spark, source)
    load_progress = dict.fromkeys(map(load_mark, CONSTRAINED_TABLES), 0)
    Warehouse(spark, output).commit(
        [replace(table, db[table]) for table in CONSTRAINED_TABLES], load_progress
    )

    assert assert_replay_matches_model(spark, source, output) == [
        outcome for *_, outcome in scenario
    ]
    version = Warehouse(spark, output).version
    assert replay_request_log(spark, source, output).count() == len(scenario)
    assert Warehouse(spark, output).version == version


def test_new_ids_can_be_referenced_immediately_in_full_and_incremental_replay(
    spark, tmp_path
):
    conference_fields = dict(
        cost=1, funder="Fund", description="New", start_date=day(1), end_date=day(2)
    )
    log = [
        request(1, "insert", "venue", street="Elm Row", street_number=2, city="Arden"),
        request(2, "insert", "conference", venue_id=2, **conference_fields),
        request(
            3,
            "insert",
            "session",
            conference_id=1,
            coordinator_id=1,
            session_date=day(1),
            session_time="09:00",
        ),
    ]
    tables = dict(
        venues=[dict(venue_id=1, street="Elm Row", street_number=1, city="Arden")],
        coordinators=[
            dict(
                coordinator_id=1,
                first_name="Ada",
                last_name="Fen",
                birth_date=day(-9000),
            )
        ],
    )
    partial_source, full_source = (
        write_tables(tmp_path / str(size), requests=log[:size], **tables)
        for size in (1, 3)
    )

    def replay_and_check(output: Path, *sources: Path) -> None:
        outcomes_df = [replay_request_log(spark, source, output) for source in sources][
            -1
        ]
        assert_same_rows(
            outcomes_df.select("seq", "outcome", "new_id"),
            [(1, "accepted", 2), (2, "accepted", 1), (3, "accepted", 1)],
        )
        assert [
            row["venue_id"] for row in read_warehouse_rows(spark, output, "conferences")
        ] == [2]
        assert len(list((output / "admissions").iterdir())) == 1

    run_concurrently(
        spark,
        [
            lambda: replay_and_check(tmp_path / "once", full_source),
            lambda: replay_and_check(tmp_path / "twice", partial_source, full_source),
        ],
    )
