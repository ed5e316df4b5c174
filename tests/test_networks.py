"""Test the graph jobs against plain Python reference implementations."""

from __future__ import annotations

from collections import Counter

import pytest

from plenaria.plans.networks.bookings import booking_conflict_groups
from plenaria.plans.networks.duplicates import merge_duplicate_participants
from plenaria.plans.networks.organizers import organizer_circles, organizer_influence
from tests.support import models
from tests.support.compare import assert_same_rows
from tests.support.messy import write_messy_tables
from tests.support.tables import (
    read_tables,
    request,
    get_sample_folder,
    read_warehouse_rows,
    write_tables,
)


def get_team_edges(tables: models.Tables) -> set[tuple[int, int]]:
    return {
        (link["organizer_id"], link["conference_id"])
        for link in tables["conference_links"]
        if link["kind"] == "assignment"
        and models.find(tables, "organizer", link["organizer_id"])
        and models.find(tables, "conference", link["conference_id"])
    }


def test_organizer_influence_matches_power_iteration(spark, tmp_path):
    edges = get_team_edges(read_tables(write_messy_tables(tmp_path)))
    n_conferences = Counter(org_id for org_id, _ in edges)
    team_size = Counter(conf_id for _, conf_id in edges)
    scores = dict.fromkeys(n_conferences, 1.0)
    for _ in range(200):
        conference_scores = Counter()
        for org_id, conf_id in edges:
            conference_scores[conf_id] += scores[org_id] / n_conferences[org_id]
        scores = dict.fromkeys(scores, 0.15)
        for org_id, conf_id in edges:
            scores[org_id] += 0.85 * conference_scores[conf_id] / team_size[conf_id]

    expected = [
        (org_id, n_conferences[org_id], pytest.approx(scores[org_id], rel=0.001))
        for org_id in sorted(scores)
    ]
    assert (
        sorted(map(tuple, organizer_influence(spark, tmp_path).collect())) == expected
    )


@pytest.mark.parametrize("sample", [False, True])
def test_organizer_circles_match_connected_components(spark, tmp_path, sample):
    source = get_sample_folder("sf0.001") if sample else write_messy_tables(tmp_path)
    tables = read_tables(source)
    edges = get_team_edges(tables)
    components = models.find_connected_components(
        (row["organizer_id"] for row in tables["organizers"]), edges
    )
    expected = [
        (
            member,
            min(component),
            len(component),
            len({conf_id for org_id, conf_id in edges if org_id in component}),
        )
        for member, component in components.items()
    ]
    assert_same_rows(organizer_circles(spark, source), expected)


def test_conflict_groups_link_requests_on_equal_non_null_keys(spark, tmp_path):
    keys = [
        (1, "a"),
        (2, "b"),
        (1, "b"),
        (None, None),
        (None, None),
        (None, ""),
        (3, ""),
        (4, "A"),
        (None, "4"),
    ]
    requests = [
        request(seq, "insert", "conference", venue_id=venue_id, funder=funder)
        for seq, (venue_id, funder) in enumerate(keys)
    ]
    groups_df = booking_conflict_groups(
        spark, write_tables(tmp_path, requests=requests * 2)
    )
    assert_same_rows(
        groups_df,
        zip(range(9), [0, 0, 0, 3, 4, 5, 5, 7, 8], [3, 3, 3, 1, 1, 2, 2, 1, 1]),
    )


@pytest.mark.parametrize("sample", [False, True])
def test_merges_duplicate_participants_and_remaps_admissions(spark, tmp_path, sample):
    source = (
        get_sample_folder("sf0.001") if sample else write_messy_tables(tmp_path / "in")
    )
    tables = read_tables(source)
    edges = []
    for row in tables["participants"]:
        email, *names = (
            (row[column] or "").strip(" ").lower()
            for column in ("email", "first_name", "last_name")
        )
        edges += [
            (row["participant_id"], key)
            for key in [(email,), (*names, row["birth_date"])]
            if all(key)
        ]
    clusters = models.find_connected_components(
        (row["participant_id"] for row in tables["participants"]), edges
    )
    seq_by_key = {}
    for row in tables["admissions"]:
        survivor_id = min(clusters.get(row["participant_id"], [row["participant_id"]]))
        null_key_seq = (
            row["seq"]
            if models.has_nulls(row, "session_id", "participant_id")
            else None
        )
        seq_by_key.setdefault(
            (survivor_id, row["session_id"], null_key_seq), row["seq"]
        )
    n_sessions = Counter(
        survivor_id
        for survivor_id, session_id, _ in seq_by_key
        if session_id is not None
    )

    merged_df = merge_duplicate_participants(spark, source, tmp_path)
    expected = [
        (member, min(cluster), len(cluster), n_sessions[min(cluster)])
        for member, cluster in clusters.items()
    ]
    assert_same_rows(merged_df, expected)
    survivor_ids = sorted(
        row["participant_id"]
        for row in read_warehouse_rows(spark, tmp_path, "participants")
    )
    assert survivor_ids == sorted({min(cluster) for cluster in clusters.values()})
    remapped = sorted(
        (row["seq"], row["participant_id"])
        for row in read_warehouse_rows(spark, tmp_path, "admissions")
    )
    assert remapped == sorted(
        (seq, survivor_id) for (survivor_id, *_), seq in seq_by_key.items()
    )
