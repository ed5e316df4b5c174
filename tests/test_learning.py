"""Tests that the ML models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice

import numpy as np
import pytest

from plenaria import open_database
from plenaria.plans.learning.attendance import forecast_attendance, score_conferences
from plenaria.plans.learning.recommendations import recommend_conferences
from plenaria.plans.learning.roles import predict_participant_flag, score_admissions
from plenaria.plans.learning.topics import cluster_talk_topics
from tests.support.compare import assert_same_rows, run_sql
from tests.support.messy import write_messy_tables
from tests.support.tables import (
    force_skew_handling,
    read_tables,
    get_sample_folder,
    read_warehouse_rows,
    write_tables,
)

ATTENDANCE_SQL = """
SELECT conference_id, start_date < DATE '2023-01-01', count(DISTINCT participant_id)
FROM conferences LEFT JOIN sessions USING (conference_id) LEFT JOIN admissions USING (session_id)
WHERE start_date IS NOT NULL
GROUP BY conference_id, start_date
"""

LATER_FLAGS_SQL = """
SELECT DISTINCT seq, lower(participant_flag) IN ('s', 'si', 'sì')
FROM admissions JOIN sessions USING (session_id) JOIN participants USING (participant_id)
WHERE admitted_at >= TIMESTAMP '2023-01-01'
"""

HISTORIES_SQL = """
SELECT participant_id, list(conference_id ORDER BY arrival)
FROM (
    SELECT participant_id, conference_id, min(seq) AS arrival
    FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
    WHERE participant_id IS NOT NULL
    GROUP BY participant_id, conference_id
)
GROUP BY participant_id
"""

ABSTRACTS_SQL = "SELECT DISTINCT entry_id, description FROM agenda WHERE kind = 'talk' AND description IS NOT NULL"


def test_forecast_beats_median_baseline(spark):
    source = get_sample_folder("sf0.01")
    labels = run_sql(source, ATTENDANCE_SQL)
    forecast = forecast_attendance(spark, source).collect()
    median = np.median([actual for _, is_train, actual in labels if is_train])

    assert sorted(row[:2] for row in forecast) == sorted(
        (key, actual) for key, is_train, actual in labels if not is_train
    )
    total_abs_error = sum(abs(row.predicted - row.actual) for row in forecast)
    assert total_abs_error <= 0.6 * sum(abs(median - row.actual) for row in forecast)


def test_forecast_ignores_holdout_admissions_and_is_reproducible_from_saved_model(
    spark, tmp_path
):
    source = get_sample_folder("sf0.001")
    tables = read_tables(source)
    holdout_ids = {
        row["conference_id"]
        for row in tables["conferences"]
        if (row["start_date"] or date.min).year >= 2023
    }
    holdout_sessions = {
        row["session_id"]
        for row in tables["sessions"]
        if row["conference_id"] in holdout_ids
    }
    tables["admissions"] = [
        row
        for row in reversed(tables["admissions"])
        if row["session_id"] not in holdout_sessions
    ]

    forecast = forecast_attendance(spark, source, tmp_path).drop("actual").collect()
    masked_forecast = forecast_attendance(
        spark, write_tables(tmp_path / "blind", **tables)
    )
    assert set(masked_forecast.drop("actual").collect()) == set(forecast)
    assert set(score_conferences(spark, source, tmp_path).collect()) >= set(forecast)


def test_forecast_is_zero_without_training_data(spark, tmp_path):
    assert {
        row.predicted
        for row in forecast_attendance(spark, write_messy_tables(tmp_path)).collect()
    } == {0.0}


def test_participant_flag_model_meets_auc_threshold(spark):
    source = get_sample_folder("sf0.01")
    scored = predict_participant_flag(spark, source).collect()
    assert sorted(row[:2] for row in scored) == sorted(run_sql(source, LATER_FLAGS_SQL))

    positives, negatives = (
        np.sort([row.probability for row in scored if row.is_active is flag])
        for flag in (True, False)
    )
    ranks = (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ) / 2
    assert ranks.mean() / len(negatives) >= 0.75


def test_probabilities_stay_calibrated_with_duplicate_feature_vectors(spark, tmp_path):
    participants = [
        dict(participant_id=0, title="Dean"),
        dict(participant_id=1, title="Student"),
    ]
    db = open_database(
        spark,
        write_tables(
            tmp_path, participants=participants, sessions=[dict(session_id=1)]
        ),
    )
    admissions = spark.range(20_002).selectExpr(
        "id AS seq",
        "1L AS session_id",
        "id % 2 AS participant_id",
        "if(id div 2 % 10 < if(id % 2 = 0, 1, 8), 'Si', 'No') AS participant_flag",
        "'No' AS keynote_flag",
        "make_timestamp_ntz(if(id < 20000, 2022, 2023), 6, 1, 0, 0, 0) AS admitted_at",
    )
    scored = predict_participant_flag(spark, db.with_tables(admissions=admissions))
    assert [row.probability for row in sorted(scored.collect())] == pytest.approx(
        [0.1, 0.8], abs=0.01
    )


def test_participant_flag_model_handles_high_cardinality_titles(spark, tmp_path):
    participants = [
        dict(participant_id=key, title=f"Title {key}") for key in range(200)
    ]
    db = open_database(
        spark,
        write_tables(
            tmp_path, participants=participants, sessions=[dict(session_id=1)]
        ),
    )
    admissions = spark.range(4200).selectExpr(
        "id AS seq",
        "1L AS session_id",
        "id % 200 AS participant_id",
        "if(id div 200 < if(id % 2 = 0, 2, 18), 'Si', 'No') AS participant_flag",
        "'No' AS keynote_flag",
        "make_timestamp_ntz(if(id < 4000, 2022, 2023), 6, 1, 0, 0, 0) AS admitted_at",
    )
    scored = sorted(
        predict_participant_flag(spark, db.with_tables(admissions=admissions)).collect()
    )
    assert [row.probability for row in scored] == pytest.approx(
        [0.1, 0.9] * 100, abs=0.01
    )


def test_probabilities_ignore_holdout_labels_and_are_reproducible_from_saved_model(
    spark, tmp_path
):
    source = write_messy_tables(tmp_path / "in")
    tables = read_tables(source)
    for row in tables["admissions"]:
        if (row["admitted_at"] or datetime.min).year >= 2023:
            row["participant_flag"] = None

    scored = (
        predict_participant_flag(spark, source, tmp_path).drop("is_active").collect()
    )
    assert all(0 < row.probability < 1 for row in scored)
    masked_scores = predict_participant_flag(
        spark, write_tables(tmp_path / "blind", **tables)
    )
    assert set(masked_scores.drop("is_active").collect()) == set(scored)
    assert set(score_admissions(spark, source, tmp_path).collect()) >= set(scored)


@pytest.mark.parametrize("sample", [False, True])
def test_recommendations_exclude_attended_conferences_and_beat_popularity_baseline(
    spark, tmp_path, sample
):
    source = get_sample_folder("sf0.01") if sample else write_messy_tables(tmp_path)
    histories = dict(run_sql(source, HISTORIES_SQL))
    holdout = {
        person: history.pop()
        for person, history in histories.items()
        if len(history) >= 3
    }
    popularity = Counter(
        conference for history in histories.values() for conference in history
    )
    by_popularity = sorted(
        popularity, key=lambda conference: (-popularity[conference], conference)
    )
    recommendations = defaultdict(list)
    for person, *rec in sorted(recommend_conferences(spark, source).collect()):
        recommendations[person].append(rec)

    assert recommendations.keys() <= holdout.keys()
    hits = baseline_hits = 0
    for person, target in holdout.items():
        baseline = list(
            islice((item for item in by_popularity if item not in histories[person]), 5)
        )
        ranks, recommended, scores = (
            [rec[column] for rec in recommendations[person]] for column in range(3)
        )
        assert ranks == list(range(1, len(baseline) + 1))
        assert scores == sorted(scores, reverse=True)
        assert len(
            {
                item
                for item in recommended
                if item in popularity and item not in histories[person]
            }
        ) == len(ranks)
        hits = hits + (target in recommended)
        baseline_hits = baseline_hits + (target in baseline)
    assert not sample or hits >= 3 * baseline_hits


def test_recommendations_are_unchanged_by_skew_handling(spark, tmp_path):
    expected = recommend_conferences(spark, write_messy_tables(tmp_path)).collect()
    force_skew_handling(spark, group_rows=2)
    assert_same_rows(recommend_conferences(spark, tmp_path), expected)


def test_topics_are_coherent(spark):
    source = get_sample_folder("sf0.01")
    texts = run_sql(source, ABSTRACTS_SQL)
    abstracts = {
        key: tokens
        for key, text in texts
        if (tokens := re.findall("[a-z]+", text.lower()))
    }
    talks = cluster_talk_topics(spark, source).collect()
    assert sorted(row[:2] for row in talks) == sorted(
        (key, len(tokens)) for key, tokens in abstracts.items()
    )

    vocabulary = {
        word: index
        for index, word in enumerate(
            {word for tokens in abstracts.values() for word in tokens}
        )
    }
    topic_vectors = np.zeros((12, len(vocabulary)))
    for entry_id, _, topic in talks:
        counts = np.bincount(
            [vocabulary[word] for word in abstracts[entry_id]],
            minlength=len(vocabulary),
        )
        topic_vectors[topic] += counts / np.linalg.norm(counts)
    assert np.linalg.norm(topic_vectors, axis=1).sum() >= 2.3 * np.linalg.norm(
        topic_vectors.sum(axis=0)
    )


def test_topics_ignore_case_word_order_and_row_order(spark, tmp_path):
    abstracts = [
        "graph proof proof",
        "PROOF, Graph; proof",
        "lattice proof",
        "sonnet verse",
        "verse rhyme",
        "42",
        None,
    ]
    agenda = [
        dict(entry_id=key, kind="talk", description=text)
        for key, text in enumerate(abstracts)
    ]
    talks = cluster_talk_topics(
        spark, write_tables(tmp_path / "in", agenda=agenda), tmp_path, topics=2
    ).collect()

    math_topic = min(talks).topic
    assert [row.topic == math_topic for row in sorted(talks)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    top_words = {
        row["topic"]: row["word"]
        for row in read_warehouse_rows(spark, tmp_path, "topic_words")
        if row["place"] == 1
    }
    assert top_words == {math_topic: "proof", 1 - math_topic: "verse"}
    reordered = write_tables(tmp_path / "again", agenda=agenda[::-1] * 2)
    assert_same_rows(cluster_talk_topics(spark, reordered, topics=2), talks)
