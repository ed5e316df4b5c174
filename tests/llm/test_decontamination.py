"""Tests that decontamination finds benchmark n-grams at any position, with no false positives."""

from __future__ import annotations

import random
import re

import pytest

from plenaria.llm.columns import BROADCAST_LIMIT_KEY
from plenaria.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from plenaria.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_passthrough_columns_unchanged,
    assert_matches_sql,
    documents,
    create_df,
    generate_text,
    write_corpus,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import enable_production_settings, get_sample_folder

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (3, LONG_TEXT[-150:]),
    (4, generate_text(8, 12)),
    (4, generate_text(8, 12)),
    (None, "ONE"),
    (5, "élan"),
]


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    tokenized_items = [
        (item_id, words) for item_id, text in items if (words := tokenize(text))
    ]
    ngrams = [
        (item_id, words[i : i + ngram_size])
        for item_id, words in tokenized_items
        for i in range(max(len(words) - ngram_size, 0) + 1)
    ]
    expected = []
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        hits = [
            (item_id, i, ngram)
            for item_id, ngram in ngrams
            for i in range(len(words))
            if words[i : i + len(ngram)] == ngram
        ]
        hit_positions = sorted(
            {i + offset for _, i, ngram in hits for offset in range(len(ngram))}
        )
        expected.append(
            (
                doc_id,
                len(words),
                hit_positions,
                sorted({item_id for item_id, *_ in hits} - {None}),
                bool(hits),
            )
        )
    return expected


@pytest.mark.parametrize("broadcast", [True, False])
def test_hits_match_brute_force(spark, broadcast):
    if not broadcast:
        spark.conf.set(BROADCAST_LIMIT_KEY, "0")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" _\n\x00")
            for _ in range(n_words)
        )

    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + size, make_random_text(size))
            for size in [*range(12), 63, 64, 65, 68, 200, 1000]
        ),
    ]
    items = [
        *EDGE_CASE_ITEMS,
        *((10 + i, make_random_text(3 + i % 9)) for i in range(20)),
    ]
    marked_df = mark_contamination(
        documents(spark, rows), create_df(spark, "benchmark", items), window=5
    )
    actual_df = marked_df.select(
        "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    )
    assert_same_rows(actual_df, brute_force_contamination(rows, items, 5))


def test_removes_contaminated_spans_or_whole_documents(spark):
    rows = [
        (1, "  Keep THIS: red, Green; blue! And this."),
        (2, "red green"),
        (3, None),
        (1, "red green blue"),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = create_df(spark, "benchmark", [(1, "Red green blue")])
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert cleaned_df.columns == filtered_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "  Keep THIS: And this."), *rows[1:3], (1, "")],
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[1:3])
    assert_passthrough_columns_unchanged(cleaned_df.collect() + filtered_df.collect())


def test_empty_inputs_produce_no_contamination(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), create_df(spark, "benchmark", [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        mark_contamination(
            documents(spark, []), create_df(spark, "benchmark", EDGE_CASE_ITEMS)
        ).collect()
        == []
    )


def test_item_ids_are_hashed_in_lexicographic_order(spark, tmp_path):
    rows = [(1, "x y z"), (2, None), (3, "y")]
    items = [(9, "x"), (10, "y z"), (100, "z")]
    assert_matches_sql(
        spark,
        benchmark_contamination,
        write_corpus(tmp_path, documents=rows, benchmark=items),
    )


def test_sample_matches_reference_sql(spark):
    assert_matches_sql(
        enable_production_settings(spark),
        benchmark_contamination,
        get_sample_folder("sf0.001"),
    )
