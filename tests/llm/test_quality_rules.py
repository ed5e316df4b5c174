"""Tests for the quality rules: text statistics against brute force, robust estimates against NumPy and injected outliers."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from plenaria.llm.quality_rules import evaluate_quality
from plenaria.llm.queries import quality_outliers
from plenaria.llm.robust_covariance import (
    chi_square_quantile,
    consistency_factor,
    fit_mcd,
    with_mahalanobis_distance,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    read_rows,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import enable_production_settings, get_sample_folder

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_statistics_match_brute_force(spark):
    phrase = "a b c d e"
    filler = [f"w{i}" for i in range(40)]
    texts = [
        "x " * 6,
        "x " * 5,
        "<a> #1\n\n<a> #1\n \n \n<a> #1\r",
        "a b c d e f a b c d e f g b c d e f",
    ]
    texts += [" ".join([phrase, *filler[:size], phrase]) for size in (39, 40)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    evaluated_df = evaluate_quality(
        documents(spark, rows).withColumnRenamed("n_chars", "n_words")
    )
    assert_same_rows(
        evaluated_df.select(*BASE_COLUMNS), [compute_base_metrics(*row) for row in rows]
    )
    assert all(
        row.kept is False and row.distance is None
        for row in evaluated_df.filter("base_failed").collect()
    )
    assert [row.kept for row in evaluated_df.filter("doc_id IN (4, 5)").collect()] == [
        True
    ] * 3


def test_empty_input_produces_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_mcd_selects_subset_with_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(1)
    inliers = rng.normal(size=(12, 3)) @ np.array([[9, 5, 0], [0, 7, -4], [0, 0, 6]])
    points = np.rint(np.vstack([inliers, rng.normal(90, 25, size=(4, 3))]))
    points_df = create_df(
        spark,
        "stratum string, point array<double>",
        [("s", point.tolist()) for point in points],
    )

    def regularized_cov(subset: np.ndarray) -> np.ndarray:
        return np.cov(subset.T, bias=True) + np.eye(3)

    best_subset = min(
        map(np.array, combinations(points, 12)),
        key=lambda subset: np.linalg.det(regularized_cov(subset)),
    )
    estimates_df = fit_mcd(points_df, 3, support=0.75)
    (estimate,) = estimates_df.collect()
    assert estimate.centre == pytest.approx(best_subset.mean(axis=0))
    assert estimate.factor == pytest.approx(
        np.linalg.cholesky(regularized_cov(best_subset))[np.tril_indices(3)]
    )
    for row in with_mahalanobis_distance(
        points_df.join(estimates_df, "stratum"), 3
    ).collect():
        offset = np.array(row.point) - best_subset.mean(axis=0)
        assert row.squared_distance == pytest.approx(
            offset @ np.linalg.solve(regularized_cov(best_subset), offset)
        )


def test_chi_square_quantile_and_consistency_factor_match_reference_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square_quantile(0.999999, 2) == pytest.approx(-2 * np.log(1e-6))
    assert consistency_factor(2, 0.5) == pytest.approx(1 / (1 - np.log(2)))


def test_outlier_detection_is_per_stratum_and_robust_to_masking(spark):
    def make_text(seed: int, uppercase: bool) -> str:
        return (
            generate_text(seed, 120).upper() if uppercase else generate_text(seed, 120)
        )

    rows = [
        (doc_id, make_text(doc_id, doc_id < 12), "en", "calm") for doc_id in range(60)
    ]
    rows += [
        (doc_id, make_text(doc_id, doc_id > 102), "en", None)
        for doc_id in range(100, 160)
    ]
    rows += [
        (200, make_text(200, False), "en", "tiny"),
        (201, make_text(201, False), "de", "calm"),
    ]
    evaluated_by_id = {
        row.doc_id: row for row in evaluate_quality(documents(spark, rows)).collect()
    }
    assert sorted(
        doc_id for doc_id, row in evaluated_by_id.items() if not row.kept
    ) == [*range(12), 100, 101, 102]
    assert [evaluated_by_id[doc_id].stratum for doc_id in (0, 100, 200, 201)] == [
        '["en","calm"]',
        '["en",null]',
        '["en"]',
        "[]",
    ]


def test_sample_filter_decisions_agree_with_labels(spark):
    folder = get_sample_folder("sf0.01")
    evaluated_df = quality_outliers(enable_production_settings(spark), str(folder))
    assert_same_rows(
        evaluated_df.select(*BASE_COLUMNS),
        [compute_base_metrics(*row) for row in read_rows(folder, "documents")],
    )
    kept_by_id = dict(
        evaluated_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labelled = [
        (quality, kept_by_id[doc_id])
        for doc_id, quality, _ in read_rows(folder, "labels")
        if doc_id in kept_by_id
    ]
    assert np.mean([is_kept for quality, is_kept in labelled if quality]) > 0.98
    assert np.mean([is_kept for quality, is_kept in labelled if not quality]) < 0.1
