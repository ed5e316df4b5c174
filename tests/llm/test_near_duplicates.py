"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plenaria.llm.columns import BROADCAST_LIMIT_KEY
from plenaria.llm.linking import BLOCK_LIMIT_KEY, link_matches_within_groups
from plenaria.llm.minhash import MinHasher
from plenaria.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    select_prefix_shingles,
)
from plenaria.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_passthrough_columns_unchanged,
    documents,
    create_df,
    generate_text,
    read_rows,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.models import find_connected_components
from tests.support.tables import enable_production_settings, get_sample_folder


def stretch(prefix: str, start: int, n_shingles: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + n_shingles + 4))


def brute_force_near_duplicates(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}

    shingle_sets = [
        (doc_id, build_shingles(split_words(ascii_lower(text))))
        for doc_id, text, *_ in rows
    ]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if (100 + threshold_pct) * len(x & y) >= threshold_pct * (len(x) + len(y))
    ]
    components = find_connected_components(
        [doc_id for doc_id, _ in shingle_sets],
        [(node, edge) for edge in edges for node in edge],
    )
    return [
        (
            doc_id,
            len(shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shift", [0, 20, 100, 400])
def test_corrected_jaccard_estimate_is_unbiased(bits, shift):
    texts = pa.array(
        [stretch(f"p{pair}w", start, 300) for pair in range(60) for start in (0, shift)]
    )
    estimator = MinHasher(bits=bits).estimator(
        pa.RecordBatch.from_struct_array(MinHasher(bits=bits).sketch(texts))
    )
    estimates = [estimator(i, np.array([i + 1]))[0] for i in range(0, 120, 2)]
    assert np.mean(estimates) == pytest.approx(
        max(300 - shift, 0) / (300 + shift), abs=0.025
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    rows = [
        (1, stretch("a", 0, 100)),
        (2, stretch("a", 0, 85)),
        (3, stretch("b", 0, 1000)),
        (4, stretch("b", 0, 849)),
    ]
    rows += [(20 - step, stretch("c", 8 * step, 100)) for step in range(8)]
    actual_df = find_near_duplicates(
        documents(spark, rows), MinHasher(threshold=0.85)
    ).select("doc_id", "component_id")
    assert_same_rows(
        actual_df,
        [(1, 1), (2, 1), (3, 3), (4, 4), *((doc_id, 13) for doc_id in range(13, 21))],
    )


@pytest.mark.parametrize("block_rows", [6, 1024])
def test_large_clusters_around_threshold_match_brute_force(spark, block_rows):
    spark.conf.set(BLOCK_LIMIT_KEY, str(block_rows))
    spark.conf.set(BROADCAST_LIMIT_KEY, "0")
    rng, texts = random.Random(1), []
    for seed in range(3):
        variants = [generate_text(seed, 160).split()]
        for _ in range(40):
            edited = list(rng.choice(variants[:6]))
            for i in rng.sample(range(160), rng.randint(0, 5)):
                edited[i] = f"edit{rng.random()}"
            variants.append(edited)
        texts += map(" ".join, variants)
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_near_duplicates(rows, 80)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 80
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_texts_sharing_a_passage_are_linked_only_when_similar(spark):
    spark.conf.set(BLOCK_LIMIT_KEY, "3")
    passage = generate_text(1, 100)
    rows = [
        (doc_id, f"{passage} {generate_text(doc_id, 5 + doc_id % 60)}")
        for doc_id in range(10, 160)
    ]
    rows += [(doc_id + 1000, f"{text} and more") for doc_id, text in rows[::10]]
    expected = brute_force_near_duplicates(rows, 80)
    assert 80 < sum(is_kept for *_, is_kept in expected) < 140
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_prefix_filter_groups_pair_at_threshold_but_not_texts_sharing_only_a_quote(
    spark,
):
    quoting_rows = [
        (doc_id, f"{stretch('quote', 0, 70)} {stretch(f'own{doc_id}x', 0, 26)}")
        for doc_id in range(10, 60)
    ]
    texts_df = create_df(
        spark,
        "id long, text string",
        [(1, stretch("a", 0, 100)), (2, stretch("a", 0, 80)), *quoting_rows],
    )
    groups_df = (
        select_prefix_shingles(texts_df, MinHasher())
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    assert_same_rows(groups_df.filter(F.size("ids") > 1).select("ids"), [([1, 2],)])


@pytest.mark.parametrize("own_words, grouped", [(10, 40), (11, 0)])
def test_prefix_filter_groups_templated_pages_only_at_or_above_threshold(
    spark, own_words, grouped
):
    pages = [
        (
            doc_id,
            f"{stretch('form', 0, 80)} {stretch(f'own{doc_id}x', 0, own_words - 4)}",
        )
        for doc_id in range(40)
    ]
    prefix_df = select_prefix_shingles(
        create_df(spark, "id long, text string", pages), MinHasher()
    )
    assert prefix_df.select("id").distinct().count() == grouped


def test_templated_pages_just_below_threshold_avoid_all_pairs_comparison(spark):
    spark.conf.set(BLOCK_LIMIT_KEY, "8")
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingHasher(MinHasher):
        def confirmed(self, rows):
            matcher = super().confirmed(rows)

            def count_and_match(index, candidates):
                comparison_count.add(len(candidates))
                return matcher(index, candidates)

            return count_and_match

    rows = [
        (doc_id, f"{stretch('form', 0, 80)} {stretch(f'own{doc_id}x', 0, 7)}")
        for doc_id in range(400)
    ]
    rows += [(doc_id + 1000, f"{text} and more") for doc_id, text in rows[::20]]
    expected = brute_force_near_duplicates(rows, 80)
    assert sum(is_kept for *_, is_kept in expected) == 400
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), CountingHasher()), expected
    )
    assert 0 < comparison_count.value < 10 * len(rows)


def test_large_group_of_exact_duplicates_produces_one_edge_per_duplicate(spark):
    spark.conf.set(BLOCK_LIMIT_KEY, "50")
    hasher = MinHasher()
    signature = hasher.sketch(pa.array(["all alike"])).field("signature")[0].as_py()
    members_df = spark.range(0, 3000, numPartitions=2).withColumns(
        {"group": F.lit(1), "centrality": F.lit(1), "signature": F.lit(signature)}
    )
    assert link_matches_within_groups(members_df, hasher.plausible).count() == 2999


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT[:-500]),
        (9, LONG_TEXT[:90_000]),
        (10, " oNE\n"),
        (11, "one one"),
        (12, generate_text(8, 40)),
    ]
    rows.append((13, generate_text(9, 50)))
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)),
        brute_force_near_duplicates(rows, 80),
    )


def test_keeps_one_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumnRenamed("n_chars", "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        zip([1, 2, 3, 4, 5, 7, None, None, -(2**63), 2**63 - 1]),
    )
    assert_passthrough_columns_unchanged(deduplicated_df.collect())


def test_empty_input_produces_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark):
    folder = get_sample_folder("sf0.001")
    expected = brute_force_near_duplicates(read_rows(folder, "documents"), 85)
    assert_same_rows(
        near_duplicate_groups(enable_production_settings(spark), str(folder)), expected
    )
