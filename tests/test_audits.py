"""Boundary tests for the audits, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from plenaria.plans.integrity.keys import check_unique_address
from plenaria.plans.integrity.values import check_birth_date, check_cost_non_negative
from plenaria.plans.rules.audits import opening_day_session_conflicts
from tests.support.compare import assert_same_rows
from tests.support.tables import day, request, write_tables

# Only conference 1 violates the opening-day rule: 2 has one session, 3 has none on day one, and 4 is hosted elsewhere.
OPENING_TABLES = dict(
    conferences=[
        dict(conference_id=key, venue_id=1, start_date=day(1)) for key in (1, 2, 3, 4)
    ],
    conference_links=[
        dict(seq=key, kind="hosting", conference_id=key, venue_id=1 + key // 4)
        for key in (1, 2, 3, 4)
    ],
    sessions=[
        dict(session_id=key, conference_id=conference_id, session_date=day(number))
        for key, (conference_id, number) in enumerate(
            [(1, 1), (1, 2), (1, 1), (2, 1), (3, 2), (3, 3), (4, 1), (4, 1)]
        )
    ],
)


def test_unique_address_check_flags_only_exact_non_null_duplicates(spark, tmp_path):
    addresses = [
        ("Elm Row", 1),
        ("Elm Row", 1),
        ("elm Row", 1),
        ("Elm Row ", 1),
        ("Elm Row", 2),
        (None, 1),
        (None, 1),
    ]
    venues = [
        dict(venue_id=key, street=street, street_number=num, city="Arden")
        for key, (street, num) in enumerate(addresses)
    ]
    assert_same_rows(
        check_unique_address(spark, write_tables(tmp_path, venues=venues)).select(
            "venue_id"
        ),
        zip([0, 1]),
    )


def test_cost_check_allows_zero_and_null(spark, tmp_path):
    conferences = [
        dict(conference_id=key, cost=cost)
        for key, cost in enumerate([-1, 0, None, -(2**31)])
    ]
    assert_same_rows(
        check_cost_non_negative(spark, write_tables(tmp_path, conferences=conferences)),
        [(0, -1), (3, -(2**31))],
    )


def test_birth_date_check_allows_as_of_date(spark, tmp_path):
    birth_dates = [date(2024, 1, 1), date(2024, 1, 2), None]
    coordinators = [
        dict(coordinator_id=key, birth_date=birth_date)
        for key, birth_date in enumerate(birth_dates)
    ]
    assert_same_rows(
        check_birth_date(spark, write_tables(tmp_path, coordinators=coordinators)),
        [(1, birth_dates[1])],
    )


def test_opening_day_conflict_requires_main_venue_and_multiple_sessions_with_one_on_start_date(
    spark, tmp_path
):
    assert_same_rows(
        opening_day_session_conflicts(spark, write_tables(tmp_path, **OPENING_TABLES)),
        [(1, 3, 2)],
    )
