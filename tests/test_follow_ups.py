"""Tests for inserts by name and talk charges, with hand-computed expected results."""

from __future__ import annotations

import pytest
from plenaria.plans.writes.by_name import insert_by_name
from plenaria.plans.writes.feeds import ingest_agenda
from plenaria.plans.writes.talks import insert_talks
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    force_skew_handling,
    day,
    follow_up,
    read_warehouse_rows,
    write_tables,
)

DATE_RANGE = dict(start_date=day(1), end_date=day(2))


def test_insert_can_reference_row_from_previous_run(spark, tmp_path):
    follow_ups = [
        follow_up(
            1, "insert", "committee", committee_type="sc ", committee_name="Papers"
        ),
        follow_up(
            2,
            "insert",
            "organizer",
            committee_seq=1,
            first_name="Ada",
            last_name="Fen",
            street_number=1,
        ),
    ]
    insert_by_name(
        spark, write_tables(tmp_path / "early", follow_ups=follow_ups[:1]), tmp_path
    )
    outcomes = insert_by_name(
        spark, write_tables(tmp_path / "grown", follow_ups=follow_ups), tmp_path
    )
    assert_same_rows(outcomes, [(1, "accepted", 1), (2, "accepted", 1)])


@pytest.mark.parametrize("crowded", [False, True])
def test_only_accepted_talks_update_conference_cost(spark, tmp_path, crowded):
    costs = [0, -80, 40, -80, 2**31 - 10, 2**31 - 11, None]
    talk_defaults = dict(kind="talk", session_id=1, description=" " * 101)
    talks = [
        dict(entry_id=key, cost=cost, **talk_defaults) for key, cost in enumerate(costs)
    ]
    other_entries = [
        dict(entry_id=7, kind="talk", session_id=1, cost=-5),
        dict(entry_id=8, kind="extra", session_id=1, description=""),
    ]
    source = write_tables(
        tmp_path / "in",
        conferences=[dict(conference_id=1, cost=50)],
        sessions=[dict(session_id=1, conference_id=1)],
        agenda=[*talks, *talks[2:3], *other_entries],
    )
    if crowded:
        force_skew_handling(spark, serial_rows=4)
        ingest_agenda(spark, source, tmp_path)
    outcomes = sorted(insert_talks(spark, source, tmp_path).collect())

    assert [row.entry_id for row in outcomes if row.outcome == "cost_rule"] == [1, 4]
    assert [row.cost_after for row in outcomes] == [
        50,
        50,
        90,
        10,
        10,
        2**31 - 1,
        2**31 - 1,
        None,
    ]
    stored = sorted(
        (row["entry_id"], len(row["description"]))
        for row in read_warehouse_rows(spark, tmp_path, "agenda")
    )
    assert stored == [*((key, 100) for key in (0, 2, 3, 5, 6)), (8, 0)]
    assert [
        row["cost"] for row in read_warehouse_rows(spark, tmp_path, "conferences")
    ] == [2**31 - 1]
