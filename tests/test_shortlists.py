"""Test that recommendations built from truncated candidate lists match those from scoring every successor."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

from plenaria.plans.learning.recommendations import (
    _build_successor_candidates,
    recommend_conferences,
)
from plenaria.session import MAX_GROUP_ROWS_KEY, MAX_TASK_ROWS_KEY
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables


def brute_force_suggestions(visits: list[tuple[int, int]]) -> list[tuple]:
    """Compute recommendations for distinct ``(participant, conference)`` visits in arrival order, with no holdout."""
    histories = defaultdict(list)
    transitions = Counter()
    expected = []
    for participant, conference in visits:
        histories[participant].append(conference)
    for history in histories.values():
        transitions.update(
            (src, dst)
            for src, successor in zip(history, history[1:])
            for dst in {successor, history[-1]}
        )
    visitor_counts = Counter(conference for _, conference in visits)
    participant_last_seq, conference_last_seq = (
        {visit[side]: seq for seq, visit in enumerate(visits)} for side in (0, 1)
    )
    for participant, history in histories.items():
        scores = {
            conf_id: count / len(histories) * 0.01
            for conf_id, count in visitor_counts.items()
            if conf_id not in history
        }
        for (src, dst), count in transitions.items():
            if (
                src in history
                and dst in scores
                and conference_last_seq[dst] >= participant_last_seq[participant]
            ):
                scores[dst] = max(scores[dst], count / visitor_counts[src])
        top_ids = (
            sorted(scores, key=lambda conf_id: (-scores[conf_id], conf_id))[:5]
            if len(history) >= 3
            else []
        )
        expected += [
            (participant, rank, conf_id, scores[conf_id])
            for rank, conf_id in enumerate(top_ids, 1)
        ]
    return expected


def test_recommendations_match_brute_force_even_when_most_conferences_are_visited(
    spark, tmp_path
):
    spark.conf.set(MAX_GROUP_ROWS_KEY, "45")
    spark.conf.set(MAX_TASK_ROWS_KEY, "200")
    rng = Random(1)
    lengths = [39, 37, 30, 20, *(rng.randint(1, 6) for _ in range(120))]
    visits = [
        (participant, conf_id)
        for participant, n in enumerate(lengths)
        for conf_id in [0, *rng.sample(range(1, 40), n)]
    ]
    rng.shuffle(visits)
    source = write_tables(
        tmp_path,
        conferences=[dict(conference_id=conf_id) for conf_id in range(40)],
        sessions=[
            dict(session_id=conf_id, conference_id=conf_id) for conf_id in range(40)
        ],
        admissions=[
            dict(seq=seq, participant_id=participant, session_id=conf_id)
            for seq, (participant, conf_id) in enumerate(visits)
        ],
    )
    assert_same_rows(
        recommend_conferences(spark, source, hide_last=False),
        brute_force_suggestions(visits),
    )


def test_candidates_are_limited_to_top_eligible_successors_of_large_conference(spark):
    visits_df = spark.range(500).selectExpr(
        "id AS participant_id", "-1L AS visited", "id AS last_booked"
    )
    successors_df = spark.range(500).selectExpr(
        "-1L AS visited", "id AS conference_id", "id AS last_seq", "2e-3 AS score"
    )
    conferences_df = spark.range(1).selectExpr(
        "-1L AS conference_id", "500L AS visitors"
    )
    candidates_df = _build_successor_candidates(
        visits_df, successors_df, conferences_df, depth=3
    ).select("participant_id", "ids", "cut")
    assert_same_rows(
        candidates_df,
        [
            (
                participant,
                list(range(500)[participant : participant + 3]),
                participant < 497,
            )
            for participant in range(500)
        ],
    )
