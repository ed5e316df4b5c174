"""Test that approximate queries stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from plenaria.plans.reports.figures import conference_attendance
from plenaria.plans.reports.presence import check_presence
from plenaria.plans.sketches.distinct import (
    approx_conference_attendance,
    approx_funder_reach,
)
from plenaria.plans.sketches.distributions import (
    approx_frequent_institutions,
    approx_lead_time_quantiles,
)
from plenaria.plans.sketches.matching import (
    approx_presence_screen,
    approx_similar_audiences,
)
from tests.support.compare import run_sql, get_sql_path
from tests.support.messy import write_messy_tables
from tests.support.tables import get_sample_folder

pytestmark = pytest.mark.parametrize("tables", ["messy", "sf0.01"])

EXACT_REACH_SQL = """
SELECT ['funder_year', 'funder', 'year'][grouping(funder, start_year) + 1], funder, start_year,
       count(DISTINCT participant_id)
FROM admissions
JOIN sessions USING (session_id)
JOIN (SELECT *, year(start_date) AS start_year FROM conferences) USING (conference_id)
WHERE participant_id IS NOT NULL AND funder IS NOT NULL AND start_year IS NOT NULL
GROUP BY GROUPING SETS ((funder, start_year), (funder), (start_year))
"""

LEAD_TIMES_SQL = """
SELECT CAST(date_trunc('month', session_date) AS DATE),
       list_sort(list((epoch_us(CAST(session_date AS TIMESTAMP)) - epoch_us(admitted_at)) // 1000000))
FROM (SELECT DISTINCT * FROM admissions) JOIN sessions USING (session_id)
WHERE admitted_at IS NOT NULL AND session_date IS NOT NULL
GROUP BY 1
"""

INSTITUTION_COUNTS_SQL = """
SELECT lower(trim(institution, ' ')), count(DISTINCT seq)
FROM admissions JOIN participants USING (participant_id)
WHERE trim(institution, ' ') <> ''
GROUP BY 1
"""

AUDIENCE_SIMILARITIES_SQL = """
WITH visits AS (
    SELECT conference_id, participant_id, count(*) OVER (PARTITION BY conference_id) AS size
    FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
    WHERE participant_id IS NOT NULL
    GROUP BY conference_id, participant_id
    QUALIFY size >= 5
)
SELECT a.conference_id, b.conference_id, count(*) / (a.size + b.size - count(*))
FROM visits a JOIN visits b USING (participant_id)
WHERE a.conference_id < b.conference_id
GROUP BY a.conference_id, b.conference_id, a.size, b.size
"""


def get_input_folder(dataset: str, tmp_path: Path) -> Path:
    return (
        write_messy_tables(tmp_path / "in")
        if dataset == "messy"
        else get_sample_folder(dataset)
    )


def index_by_key(rows: list[tuple]) -> dict[tuple, float]:
    """Map each row's leading columns, which must form a unique key, to its last column."""
    values = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(values) == len(rows)
    return values


def assert_close_counts(approx_rows: list[tuple], exact_rows: list[tuple]) -> None:
    actual = index_by_key(approx_rows)
    exact = index_by_key(exact_rows)
    assert actual.keys() == exact.keys()
    assert all((actual[key] == 0) == (count == 0) for key, count in exact.items())
    assert all(
        abs(actual[key] - count) <= max(0.05 * count, 2) for key, count in exact.items()
    )


def test_attendance(spark, tmp_path, tables):
    source = get_input_folder(tables, tmp_path)
    exact = run_sql(source, get_sql_path(conference_attendance).read_text())
    assert_close_counts(approx_conference_attendance(spark, source).collect(), exact)


def test_funder_reach(spark, tmp_path, tables):
    source = get_input_folder(tables, tmp_path)
    assert_close_counts(
        approx_funder_reach(spark, source).collect(), run_sql(source, EXACT_REACH_SQL)
    )


def test_lead_time_quantiles(spark, tmp_path, tables):
    source = get_input_folder(tables, tmp_path)
    lead_times = dict(run_sql(source, LEAD_TIMES_SQL))
    rows = sorted(approx_lead_time_quantiles(spark, source).collect())
    assert [row[:2] for row in rows] == [
        (month, pct) for month in sorted(lead_times) for pct in (10, 50, 90, 99)
    ]
    for month, pct, count, seconds in rows:
        n_below = bisect_left(lead_times[month], seconds)
        n_at_or_below = bisect_right(lead_times[month], seconds)
        assert count == len(lead_times[month])
        assert n_below < n_at_or_below
        assert 100 * n_at_or_below >= (pct - 1) * count
        assert 100 * n_below <= (pct + 1) * count


def test_frequent_institutions(spark, tmp_path, tables):
    source = get_input_folder(tables, tmp_path)
    exact = index_by_key(run_sql(source, INSTITUTION_COUNTS_SQL))
    actual = index_by_key(approx_frequent_institutions(spark, source).collect())
    total = sum(exact.values())
    assert actual.keys() >= {
        name for name, count in exact.items() if count >= 0.005 * total
    }
    assert all(exact[name] >= 0.004 * total for name in actual)
    assert all(
        abs(count - exact[name]) <= 0.001 * total for name, count in actual.items()
    )


def test_similar_audiences(spark, tmp_path, tables):
    source = get_input_folder(tables, tmp_path)
    exact = index_by_key(run_sql(source, AUDIENCE_SIMILARITIES_SQL))
    actual = index_by_key(approx_similar_audiences(spark, source).collect())
    expected_pairs = {pair for pair, similarity in exact.items() if similarity >= 0.5}
    assert len(expected_pairs & actual.keys()) >= 0.95 * len(expected_pairs) > 0
    assert all(similarity == exact[pair] >= 0.4 for pair, similarity in actual.items())


def test_presence_screen(spark, tmp_path, tables):
    source = get_input_folder(tables, tmp_path)
    actual = dict(approx_presence_screen(spark, source, tmp_path).collect())
    exact = run_sql(source, get_sql_path(check_presence).read_text())
    assert len(actual) == len(exact)
    assert all(
        actual[seq] == present
        for seq, *_, present, message in exact
        if present or message is None
    )
    absent_results = {
        tuple(lookup_key): actual[seq]
        for seq, *lookup_key, present, message in exact
        if message and not present
    }
    assert sum(absent_results.values()) <= 0.02 * len(absent_results) + 3

    ((n_admissions,),) = run_sql(source, "SELECT count(*) FROM admissions")
    assert (
        sum(
            file.stat().st_size for file in tmp_path.glob("presence_screen/*/*.parquet")
        )
        < 2.5 * n_admissions + 8000
    )
