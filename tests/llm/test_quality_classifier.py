"""Tests that attention finds the passages that determine a label and that the classifier generalizes to unseen documents."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from plenaria.llm import attention
from plenaria.llm.quality_classifier import (
    filter_by_quality_score,
    extract_passage_features,
    score_quality,
    train_quality_classifier,
)
from plenaria.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passthrough_columns_unchanged,
    documents,
    create_df,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support.tables import enable_production_settings, get_sample_folder


def generate_text_with_spam(seed: int, n_passages: int, spam_index: int | None) -> str:
    """Generate text in which the passage at `spam_index`, if given, is synthetic spam."""
    words = generate_text(seed, 64 * n_passages).split()
    return " ".join(
        f"{word.upper()}!!" if i // 64 == spam_index else word
        for i, word in enumerate(words)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in attention.init_weights(5, rng).items()
    }
    bags = attention.Bags(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 1.0])

    def loss(overrides: dict[str, np.ndarray]) -> float:
        return -np.log(
            np.abs(
                1 - labels - attention.forward(weights | overrides, bags).probability
            )
        ).mean()

    for name, gradient in attention.compute_gradients(weights, bags, labels).items():
        direction = rng.normal(size=gradient.shape)
        slope = (
            loss({name: weights[name] + 1e-6 * direction})
            - loss({name: weights[name] - 1e-6 * direction})
        ) / 2e-6
        assert (gradient * direction).sum() == pytest.approx(slope, rel=1e-4), name


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for _, text, *_ in EDGE_CASE_ROWS]
    batched = extract_passage_features(pa.array(texts))
    assert batched.sizes.tolist() == [1, 1, 1, 469, *[1] * 9]
    np.testing.assert_array_equal(
        batched.features,
        np.vstack(
            [extract_passage_features(pa.array([text])).features for text in texts]
        ),
    )


def test_locates_spam_passage_using_only_document_labels(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            generate_text_with_spam(
                doc_id, 6, None if doc_id % 2 else rng.randrange(6)
            ),
        )
        for doc_id in range(200)
    ]
    model = train_quality_classifier(
        documents(spark, rows),
        create_df(spark, "labels", [(doc_id, doc_id % 2) for doc_id in range(200)]),
    )
    eval_df = documents(
        spark,
        [
            (0, generate_text_with_spam(900, 30, 29)),
            (1, generate_text_with_spam(900, 30, None)),
        ],
    )
    spam_doc, clean_doc = sorted(score_quality(eval_df, model).collect())
    assert spam_doc.score < 0.3 and clean_doc.score > 0.9
    assert (
        np.argmax(spam_doc.passage_weights) == 29
        and max(spam_doc.passage_weights) > 0.5
    )
    filtered_rows = filter_by_quality_score(
        eval_df.withColumnRenamed("lang", "score"), model
    ).collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [(1, None)]
    assert_passthrough_columns_unchanged(filtered_rows)


def test_edge_case_rows_and_labels_produce_finite_scores(spark):
    labels_df = create_df(
        spark,
        "labels",
        [
            (1, 0),
            (2, 0),
            (2, 1),
            (4, 1),
            (5, 1),
            (5, 1),
            (6, None),
            (None, 0),
            (7, 1),
            (99, 7),
        ],
    )
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumnRenamed("n_chars", "score")
    scored = score_quality(
        docs_df, train_quality_classifier(docs_df, labels_df, max_passages=100)
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and sum(row.passage_weights) == pytest.approx(1)
        for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (5, 6)}) == 1
    assert max(row.score for row in scored if row.doc_id in (1, 2, 3)) < 0.1
    assert_passthrough_columns_unchanged(scored)


def test_every_text_scores_one_half_without_labels(spark):
    model = train_quality_classifier(
        documents(spark, []), create_df(spark, "labels", [])
    )
    assert {
        row.score
        for row in score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    } == {0.5}
    assert score_quality(documents(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    folder = get_sample_folder("sf0.01")
    scored_by_id = {
        row.doc_id: row
        for row in quality_scores(
            enable_production_settings(spark), str(folder)
        ).collect()
    }
    labels = {doc_id: quality for doc_id, quality, _ in read_rows(folder, "labels")}
    held_out_ids = {doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 4 == 2}
    assert held_out_ids == {
        doc_id for doc_id in labels if scored_by_id[doc_id].held_out
    }
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    scored_by_id[doc_id].predicted == quality
                    for doc_id in held_out_ids
                    if labels[doc_id] == quality
                ]
            )
            >= 0.9
        )

    id_text_rows = [row[:2] for row in reversed(read_rows(folder, "documents"))]
    flipped_labels = [
        (doc_id, 1 - quality if doc_id in held_out_ids else quality)
        for doc_id, quality in labels.items()
    ]
    rescored = quality_scores(
        spark, write_corpus(tmp_path, documents=id_text_rows, labels=flipped_labels)
    ).collect()
    assert [row.score for row in rescored] == pytest.approx(
        [scored_by_id[row.doc_id].score for row in rescored], abs=1e-6
    )
