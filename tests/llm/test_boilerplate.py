"""Tests for boilerplate removal, which drops lines based on the fraction of a host's pages that contain them."""

from __future__ import annotations

from plenaria.llm.boilerplate import drop_boilerplate, extract_host
from plenaria.llm.queries import boilerplate_free_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passthrough_columns_unchanged,
    assert_matches_sql,
    documents,
    create_df,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import enable_production_settings, get_sample_folder


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    big_host_texts = [
        "Menu\none\nMenu",
        "Menu\n\ntwo",
        "Menu",
        "Half\n\nx\nx\nx\nx",
        "Half\n\nmenu",
    ]
    rows = [
        *((doc_id, text, "en", "big") for doc_id, text in enumerate(big_host_texts)),
        (5, "Menu\nsix", "en", "small"),
    ]
    cleaned_df = drop_boilerplate(documents(spark, rows), max_ratio=0.4, min_pages=2)
    unchanged_rows = [
        (3, big_host_texts[3], 6, 0),
        (4, big_host_texts[4], 3, 0),
        (5, "Menu\nsix", 2, 0),
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped_lines"),
        [(0, "one", 3, 2), (1, "\ntwo", 3, 1), (2, "", 1, 1), *unchanged_rows],
    )


def test_extracts_hosts_from_urls_and_groups_missing_hosts_together(spark):
    urls = [
        "http://A.example/1",
        "https://a.example:8/2?x",
        "http://b.example/",
        "not a url",
        None,
    ]
    pages_df = create_df(
        spark,
        "url string, text string",
        [(url, f"Menu\n{i}") for i, url in enumerate(urls)],
    )
    cleaned_df = drop_boilerplate(pages_df, extract_host("url"), min_pages=2)
    assert_same_rows(cleaned_df.select("text"), zip(["0", "1", "Menu\n2", "3", "4"]))


def test_duplicate_pages_are_boilerplate_unless_counted_once(spark):
    article = "\n".join(f"line {i}" for i in range(5000))
    docs_df = documents(spark, [(doc_id, article) for doc_id in range(6)])
    assert {row.text for row in drop_boilerplate(docs_df).collect()} == {""}
    assert {
        row.text for row in drop_boilerplate(docs_df, copies_count_once=True).collect()
    } == {article}


def test_edge_case_rows_are_unchanged_with_auto_broadcast_disabled(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    banner_rows = [
        (doc_id, f"Banner\n{doc_id}", "en", source)
        for doc_id in range(20, 25)
        for source in ("a", None)
    ]
    cleaned_df = drop_boilerplate(
        documents(spark, EDGE_CASE_ROWS + banner_rows).withColumnRenamed(
            "n_chars", "N_LINES"
        )
    )
    expected = [
        *((*row[:2], 0) for row in EDGE_CASE_ROWS),
        *((doc_id, str(doc_id), 1) for doc_id, *_ in banner_rows),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_dropped_lines"), expected)
    assert_same_rows(
        cleaned_df.filter("doc_id IN (1, 2, 3)").select("n_lines"), zip([0, 0, 2])
    )
    assert_passthrough_columns_unchanged(cleaned_df.collect())
    assert drop_boilerplate(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark):
    assert_matches_sql(
        enable_production_settings(spark),
        boilerplate_free_texts,
        get_sample_folder("sf0.01"),
    )
