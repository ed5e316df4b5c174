"""Test the operators against brute-force results on adversarial inputs: hot keys, long chains and extreme values."""

from __future__ import annotations

import random
from datetime import date
from itertools import accumulate, combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plenaria.operators.bloom import build_bloom_filter, mark_maybe_contained
from plenaria.operators.centrality import membership_rank
from plenaria.operators.components import connected_components
from plenaria.operators.edits import find_single_edit_pairs
from plenaria.operators.intervals import (
    IntervalIndex,
    find_overlapping_pairs,
    find_overlapping_intervals,
    mark_overlaps,
)
from plenaria.operators.running import (
    find_first_id_over_limit,
    id_bucket_levels,
    max_before,
    sum_before,
    with_running_aggregates,
)
from plenaria.operators.similarity import find_overlapping_sets, find_similar_sets
from tests.support.compare import assert_same_rows
from tests.support.tables import force_skew_handling, day

BOOKING_SCHEMA = "seq long, venue_id long, start_date date, end_date date"


def create_df(spark, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def intervals_overlap(left: tuple, right: tuple) -> bool:
    return left[-2] <= right[-1] and right[-2] <= left[-1]


def test_connected_components_handles_long_chain_and_large_star(spark):
    force_skew_handling(spark, group_rows=40)
    path = random.Random(1).sample(range(1000, 9000), 200)
    star = range(-150, 0)
    edges = [*zip(path, path[1:]), *((2**62, leaf) for leaf in star), (7, 7)]
    expected = [
        *((node, min(path)) for node in path),
        *((node, -150) for node in [*star, 2**62]),
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def test_membership_rank_is_within_tolerance_of_exact_solution(spark):
    pairs = (
        {(member, 0) for member in range(25)}
        | {(0, group) for group in range(1, 12)}
        | {(40, 99)}
    )
    pairs |= {(member, member // 2) for member in range(24, 40)}
    pairs |= {(member, member // 2 + 1) for member in range(24, 40, 2)}
    members, groups = (sorted({pair[side] for pair in pairs}) for side in (0, 1))
    incidence = np.array(
        [[(member, group) in pairs for group in groups] for member in members], float
    )
    transition = (incidence / incidence.sum(0)) @ (incidence.T / incidence.sum(1))
    exact = np.linalg.solve(
        np.eye(len(members)) - 0.85 * transition, np.full(len(members), 0.15)
    )

    scores_df = membership_rank(
        create_df(spark, "member long, group long", pairs), 0.85, 0.001
    )
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        exact, rel=0.001
    )


def test_running_aggregates_are_exact_across_buckets(spark):
    force_skew_handling(spark)
    rng = random.Random(2)
    random_ids = (
        rng.randrange(-(2**bits), 2**bits) for bits in (4, 21, 43) for _ in range(20)
    )
    ids = sorted({-(2**63), 2**63 - 1, *random_ids})
    values = [rng.randint(-9, 9) for _ in ids]
    hot_key_rows = [("hot", *row) for row in zip(ids, values)]
    df = create_df(
        spark, "key string, id long, value int", [*hot_key_rows, ("cold", 0, 5)]
    )

    value = F.col("value")
    actual_df = with_running_aggregates(
        df,
        ["key"],
        id_bucket_levels("id"),
        total=sum_before(value),
        top=max_before(value),
    )
    expected = zip(
        ids, values, accumulate(values, initial=0), [None, *accumulate(values, max)]
    )
    assert_same_rows(
        actual_df, [*(("hot", *row) for row in expected), ("cold", 0, 5, 0, None)]
    )
    assert find_first_id_over_limit(df, ["key"], "id", 10) == ids[10]


def test_finds_overlaps_for_intervals_of_any_length_including_reversed(spark):
    rng = random.Random(3)
    starts = [
        rng.choice([rng.randint(0, 99), rng.randint(-40_000, 9000)]) for _ in range(150)
    ]
    lengths = [0, 0, 1, 2, -1, -9, 63, 64, 130, 5000]
    bookings = [
        (seq, seq % 30, day(start), day(start + rng.choice(lengths)))
        for seq, start in enumerate(starts)
    ]
    bookings += [(200, 0, date.min, date.max), (201, 1, *bookings[1][2:])]
    pairs = [
        (a[0], b[0])
        for a, b in combinations(bookings, 2)
        if a[1] == b[1] and intervals_overlap(a, b)
    ]
    rows_with_nulls = [
        (300, 0, None, day(1)),
        (301, None, day(1), day(2)),
        (302, None, day(1), day(2)),
    ]
    df = create_df(spark, BOOKING_SCHEMA, bookings + rows_with_nulls)

    id_cols = "earlier.seq", "later.seq"
    assert_same_rows(
        find_overlapping_pairs(df, "venue_id", "seq").select(
            F.least(*id_cols), F.greatest(*id_cols)
        ),
        pairs,
    )
    assert_same_rows(
        find_overlapping_intervals(df, "venue_id").select("seq"),
        zip({seq for pair in pairs for seq in pair}),
    )
    marked_df = mark_overlaps(
        df.where("seq >= 75"), df.where("seq < 75"), "venue_id", "clashes"
    )
    assert_same_rows(
        marked_df.where("clashes").select("seq"),
        zip({b for a, b in pairs if a < 75 <= b}),
    )


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 60), st.integers(-4, 40))))
def test_interval_index_matches_linear_scan(operations):
    index, intervals = IntervalIndex(), []
    for should_release, start, length in operations:
        interval = start, start + length
        assert index.clashes(*interval) == any(
            intervals_overlap(interval, other) for other in intervals
        )
        if should_release and intervals:
            index.release(*intervals.pop(start % len(intervals)))
        else:
            index.hold(*interval)
            intervals.append(interval)


def test_finds_all_pairs_at_edit_distance_one(spark):
    texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("ab🌱", repeat=size)
    ]

    def get_deletions(text: str) -> list[str]:
        return [text[:i] + text[i + 1 :] for i in range(len(text))]

    expected = [
        (1, a, b)
        for a, b in combinations(sorted(texts), 2)
        if a in get_deletions(b)
        or b in get_deletions(a)
        or any(x == y for x, y in zip(get_deletions(a), get_deletions(b)))
    ]
    df = create_df(
        spark, "key int, text string", [*((1, text) for text in texts), (2, "ab")]
    )
    assert_same_rows(find_single_edit_pairs(df, ["key"], "text", "other"), expected)


def make_sets_with_frequent_members(n_frequent: int) -> dict[int, set[int]]:
    """Generate groups of five sets sampled from a small shared pool, plus high-frequency members across all groups."""
    rng = random.Random(4)
    return {
        set_id: {
            *rng.sample(
                range(set_id // 5 * 10, set_id // 5 * 10 + 12), rng.randint(1, 11)
            )
        }
        | {-member for member in range(1, n_frequent + 1) if rng.random() < 2 / member}
        for set_id in range(300)
    }


def create_memberships_df(spark, sets: dict[int, set[int]]) -> DataFrame:
    return create_df(
        spark,
        "set_id long, member long",
        ((set_id, member) for set_id in sets for member in sets[set_id]),
    )


def test_set_overlap_counts_include_frequent_members(spark):
    sets = make_sets_with_frequent_members(7)
    overlap_sizes = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sets, 2)}
    expected = [
        (a, b, n, n / len(sets[a] | sets[b]))
        for (a, b), n in overlap_sizes.items()
        if n >= 5
    ]
    assert_same_rows(
        find_overlapping_sets(create_memberships_df(spark, sets), 5), expected
    )


def test_finds_similar_sets_despite_frequent_members(spark):
    sets = {
        set_id: members
        for set_id, members in make_sets_with_frequent_members(2).items()
        if len(members) >= 5
    }
    exact = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sets, 2)
    }
    actual = {
        (a, b): similarity
        for a, b, similarity in find_similar_sets(
            create_memberships_df(spark, sets), 5, 0.4
        ).collect()
    }
    expected_pairs = {pair for pair in exact if exact[pair] >= 0.5}
    assert len(expected_pairs & actual.keys()) >= 0.95 * len(expected_pairs) > 0
    assert all(similarity == exact[pair] >= 0.4 for pair, similarity in actual.items())


def test_finds_sets_whose_similarity_depends_on_frequent_members(spark):
    """Each pair shares two exclusive members and two that are in every set, for a Jaccard similarity of exactly 0.5."""
    sets = {
        key: {-1, -2, key // 2 * 2, key // 2 * 2 + 1, 10_000 + key, 20_000 + key}
        for key in range(1000)
    }
    actual = find_similar_sets(create_memberships_df(spark, sets), 5, 0.4).collect()
    assert {tuple(row) for row in actual} <= {
        (key, key + 1, 0.5) for key in range(0, 1000, 2)
    }
    assert len(actual) == len(set(actual)) >= 495


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(20_000).union(spark.sql("SELECT NULL"))
    matched_df = mark_maybe_contained(
        probe_df, ["id"], build_bloom_filter(spark.range(10_000)), "maybe"
    ).where("maybe")
    true_positives, false_positives = matched_df.agg(
        F.count_if(F.col("id") < 10_000), F.count_if(F.expr("id < 10000 IS NOT TRUE"))
    ).first()
    assert true_positives == 10_000
    assert false_positives < 100
