"""Test that shards are balanced in size and source mixture, and are determined only by the rows and the seed."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

from plenaria.llm.queries import mixture_shards
from plenaria.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passthrough_columns_unchanged,
    documents,
    write_corpus,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import enable_production_settings

SOURCE_COUNTS = {"hot": 700, "mid": 230, None: 61, "rare": 12}
ROWS = [
    (doc_id, f"text {doc_id}", "en", source)
    for doc_id, source in enumerate(Counter(SOURCE_COUNTS).elements())
]


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_every_prefix_of_shard_order_matches_source_mixture(spark):
    sharded_rows = sorted(
        assign_shards(documents(spark, ROWS), 7)
        .select("shard", "slot", "source", "doc_id")
        .collect()
    )
    assert_shards_balanced_and_contiguous(sharded_rows, 7)
    seen = Counter()
    for position, row in enumerate(sharded_rows, 1):
        seen[row.source] += 1
        # Ordering by fractional rank keeps the fraction consumed from each source equal, to within one row per source.
        assert all(
            (seen[row.source] - 1) / SOURCE_COUNTS[row.source]
            < (seen[source] + 1) / SOURCE_COUNTS[source]
            for source in SOURCE_COUNTS
        )
        assert all(
            abs(seen[source] - position * size / len(ROWS)) < 3
            for source, size in SOURCE_COUNTS.items()
        )
    hot_doc_ids = [row.doc_id for row in sharded_rows if row.source == "hot"]
    assert (
        0.4
        < sum(a < b for a, b in zip(hot_doc_ids, hot_doc_ids[1:])) / len(hot_doc_ids)
        < 0.6
    )


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def get_assignments(rows: list[tuple], seed: int) -> set:
        return set(
            assign_shards(documents(spark, rows), 7, seed)
            .select("doc_id", "shard", "slot")
            .collect()
        )

    baseline = get_assignments(ROWS, 0)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    assert get_assignments(ROWS[::-1], 0) == baseline
    assert len(get_assignments(ROWS, 1) & baseline) < 50


def test_single_row_sources_are_distributed_across_all_shards(spark):
    rows = [
        (doc_id, "", "en", "hot" if doc_id % 2 else f"site {doc_id}")
        for doc_id in range(1000)
    ]
    shard_counts = (
        assign_shards(documents(spark, rows), 5)
        .filter("source <> 'hot'")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(shard_counts) == 5 and all(
        75 < row["count"] < 125 for row in shard_counts
    )


def test_assigns_slot_to_every_edge_case_row(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumnRenamed("n_chars", "slot")
    stored_df = write_shards(docs_df, str(tmp_path / "odd"), 4)
    assert_same_rows(
        stored_df.select("doc_id", "text", "lang", "source"), EDGE_CASE_ROWS
    )
    assert_shards_balanced_and_contiguous(stored_df.collect(), 4)
    assert_passthrough_columns_unchanged(stored_df.collect())
    assert write_shards(documents(spark, []), str(tmp_path / "none"), 4).collect() == []


def test_listing_matches_stored_texts_with_fewer_rows_than_shards(spark, tmp_path):
    listing_df = mixture_shards(
        enable_production_settings(spark),
        write_corpus(tmp_path, documents=EDGE_CASE_ROWS),
    )
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(text) + 16, crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    ]
    assert_same_rows(
        listing_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
    assert_shards_balanced_and_contiguous(listing_df.collect(), 40)
