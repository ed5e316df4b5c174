"""Tests for the GRU language model: math against reference formulas, counts against brute force, and held-out likelihood."""

from __future__ import annotations

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from plenaria.llm import gru
from plenaria.llm.language_model import (
    LanguageModelConfig,
    score_documents,
    train_language_model,
)
from plenaria.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    read_rows,
    split_words,
)
from tests.support.tables import enable_production_settings, get_sample_folder

CLASSES = gru.SymbolClasses(
    np.array([0, 1, 1, 2, 2, 2, 3, 4, 3], np.uint8), np.array([0, 1, 3, 6])
)


def make_random_weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    initial_weights = gru.init_weights(
        CLASSES, np.ones(9), hidden=4, embedding=3, seed=0
    )
    return {
        name: rng.normal(0, 0.7, value.shape) for name, value in initial_weights.items()
    }


def compute_reference_scores(
    weights: dict[str, np.ndarray], symbols: list[int]
) -> list[float]:
    def log_softmax(layer: str, start: int, end: int, target: int) -> float:
        logits = weights[layer][start:end] @ [*state, 1]
        return logits[target - start] - np.log(np.exp(logits).sum())

    state, scores = np.zeros(4), []
    for previous, symbol in zip([gru.END_SYMBOL, *symbols], symbols):
        input_proj = (weights["input"] @ [*weights["embedding"][previous], 1]).reshape(
            3, -1
        )
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = int(CLASSES.of_symbol[symbol])
        word_log_prob = (
            log_softmax("word", *CLASSES.bounds[class_id : class_id + 2], symbol)
            if class_id < 3
            else 0
        )
        scores.append(log_softmax("class", 0, 5, class_id) + word_log_prob)
    return scores


def compute_unigram_metrics(
    train_rows: list[tuple], text: str | None
) -> tuple[int, int, float]:
    counts = Counter(
        token
        for _, train_text, *_ in train_rows
        for token in [*split_words(ascii_lower(train_text)), None]
    )
    tokens = [*split_words(ascii_lower(text)), None]
    smoothed_total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def test_scoring_carries_hidden_state_across_all_windows_of_a_document():
    rng = random.Random(2)
    weights = make_random_weights()
    sequences = [
        [*rng.choices(range(1, 9), k=size), gru.END_SYMBOL]
        for size in (3, 0, 9000, 40, 40, 1)
    ]
    actual = gru.log_probabilities(
        weights,
        CLASSES,
        np.concatenate(sequences),
        np.array([len(seq) for seq in sequences]),
    )
    np.testing.assert_allclose(
        actual,
        [
            score
            for seq in sequences
            for score in compute_reference_scores(weights, seq)
        ],
        atol=1e-9,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    weights = make_random_weights()
    window = (
        rng.integers(0, 9, (6, 5)),
        rng.integers(-1, 9, (6, 5)),
        rng.normal(size=(4, 5)),
    )
    _, gradients, _ = gru.backpropagate(weights, CLASSES, *window)
    for name, values in weights.items():
        direction = rng.normal(size=values.shape)
        perturbed = (
            weights | {name: values + step * direction} for step in (1e-6, -1e-6)
        )
        loss_plus, loss_minus = (
            gru.backpropagate(params, CLASSES, *window)[0] for params in perturbed
        )
        assert (gradients[name] * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-5
        ), name


def test_training_carries_hidden_state_across_windows_and_resets_it_between_documents():
    weights = make_random_weights()
    sequences = [[3, 7, 1, 4, 0], [8, 2, 5, 0]]
    targets = np.concatenate(sequences)[:, None]
    inputs = np.roll(targets, 1)
    state = np.zeros((4, 1))
    loss = 0.0
    for i in range(0, 9, 3):
        window_loss, _, state = gru.backpropagate(
            weights, CLASSES, inputs[i : i + 3], targets[i : i + 3], state
        )
        loss += window_loss
    assert -loss == pytest.approx(
        sum(sum(compute_reference_scores(weights, seq)) for seq in sequences)
    )


def test_edge_case_counts_are_exact_regardless_of_lexicon_size(spark):
    train_rows, scores = EDGE_CASE_ROWS[:8], []
    for lexicon_words in (20, 100_000):
        model = train_language_model(
            documents(spark, train_rows),
            LanguageModelConfig(softmax_words=20, lexicon_words=lexicon_words),
        )
        scored = sorted(
            score_documents(documents(spark, EDGE_CASE_ROWS), model).collect(),
            key=lambda row: repr(row[:3]),
        )
        expected = sorted(
            (
                (row[0], *compute_unigram_metrics(train_rows, row[1]))
                for row in EDGE_CASE_ROWS
            ),
            key=lambda row: repr(row[:3]),
        )
        assert [row[:3] for row in scored] == [row[:3] for row in expected]
        assert [row.base_score for row in scored] == pytest.approx(
            [row[3] for row in expected], rel=1e-10
        )
        scores.append([row.score for row in scored])
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)
    assert all(-math.inf < score < 0 for score in scores[0])


def test_known_and_unseen_word_probabilities_sum_to_one(spark):
    """With the output weights zeroed, the probability of a one-word text is P(word) * P(end symbol)."""
    text = generate_text(1, 400)
    model = train_language_model(
        documents(spark, [(1, text)]),
        LanguageModelConfig(softmax_words=8, lexicon_words=12),
    )
    model.weights["class"][:] = model.weights["word"][:] = 0
    unseen_words = pa.array(
        [f"unseen{i}" for i in range(100, 200)]
        + [f"x{chr(code)}" for code in range(0x100, 0x140)]
    )
    tokens, symbols, _ = model.lexicon.read(unseen_words)
    unseen_word_by_class = dict(
        zip(model.lexicon.classes.of_symbol[symbols[:-1]], tokens.distinct.to_pylist())
    )
    texts = ["", *set(split_words(ascii_lower(text))), *unseen_word_by_class.values()]
    end_score, *word_scores = (
        row.score
        for row in sorted(
            score_documents(documents(spark, enumerate(texts)), model).collect()
        )
    )
    assert 10**end_score + sum(
        10 ** (score - end_score) for score in word_scores
    ) == pytest.approx(1, abs=1e-5)


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0


def test_learns_word_order(spark):
    def make_cyclic_words(offset: int) -> list[str]:
        return [f"w{(offset + i) % 11}" for i in range(200)]

    model = train_language_model(
        documents(
            spark,
            [(doc_id, " ".join(make_cyclic_words(doc_id))) for doc_id in range(150)],
        )
    )
    eval_rows = [
        (0, " ".join(make_cyclic_words(3))),
        (1, " ".join(random.Random(4).sample(make_cyclic_words(3), 200))),
    ]
    ordered, shuffled = sorted(
        score_documents(documents(spark, eval_rows), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 10 * ordered.score


def test_beats_unigram_baseline_on_held_out_sample(spark):
    rows = read_rows(get_sample_folder("sf0.001"), "documents")
    train_rows = [row for row in rows if crc32(str(row[0]).encode()) % 7 != 2]
    result_df = language_model_scores(
        enable_production_settings(spark), str(get_sample_folder("sf0.001"))
    )
    scored_by_id = {row.doc_id: row for row in result_df.collect()}
    held_out = [scored_by_id[row[0]] for row in rows if row not in train_rows]
    assert len(scored_by_id) == len(rows) and sum(
        row.held_out for row in scored_by_id.values()
    ) == len(held_out)
    assert {row.train_tokens for row in scored_by_id.values()} == {
        sum(scored_by_id[row[0]].n_tokens for row in train_rows)
    }
    assert all(row.held_out for row in held_out) and any(
        row.n_known < row.n_tokens for row in held_out
    )
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )
