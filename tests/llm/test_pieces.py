"""Tests that the automaton's Viterbi search finds the optimal segmentation and that decoding restores the text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from plenaria.llm.merge_order import build_adjacency_rule
from plenaria.llm.pieces import PieceCodec, Segmenter, decode_pieces, encode_pieces
from plenaria.llm.queries import PIECE_MODEL, piece_encodings
from plenaria.llm.word_cache import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passthrough_columns_unchanged,
    documents,
    create_df,
    read_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import enable_production_settings, get_sample_folder


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@cache
def codec() -> PieceCodec:
    return PieceCodec(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


def enumerate_segmentations(text: str) -> Iterator[list[str]]:
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        yield from ([text[:end], *rest] for rest in enumerate_segmentations(text[end:]))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("abéz", max_size=8),
)
def test_finds_optimal_segmentation_and_breaks_ties_by_longer_last_piece(scores, text):
    ids = {piece: piece_id for piece_id, piece in enumerate(scores, 1)}

    def ranking_key(pieces: list[str]) -> tuple:
        return sum(scores.get(piece, min(scores.values()) - 10) for piece in pieces), [
            *map(len, pieces[::-1])
        ]

    candidates = (
        pieces
        for pieces in enumerate_segmentations(text)
        if all(piece in scores or len(piece) == 1 for piece in pieces)
    )
    segmenter = Segmenter(
        {piece: (ids[piece], score) for piece, score in scores.items()},
        {},
        unknown_id=0,
    )
    assert segmenter.segment(text) == [
        ids.get(piece, 0) for piece in max(candidates, key=ranking_key)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-4, -1), min_size=6
    ),
    st.text("ab", max_size=14) | st.text("abz", max_size=14),
)
def test_search_with_adjacency_rule_matches_bpe_merging(scores, text):
    pieces = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(pieces))
        if a + b in scores
    ]:
        _, i = min(merges)
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    ids = {piece: piece_id for piece_id, piece in enumerate(scores, 1)}
    segmenter = Segmenter(
        {piece: (ids[piece], score) for piece, score in scores.items()},
        {},
        0,
        build_adjacency_rule(scores),
    )
    assert segmenter.segment(text) == [ids.get(piece, 0) for piece in pieces]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text(" \n\rthe;=-"),
        min_size=1,
    )
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(texts):
    assert codec().encode(pa.array(texts)).to_pylist() == library().encode(texts)


def test_encoding_matches_sentencepiece_on_repeated_characters():
    texts = [
        f"a{character * length}b"
        for character in " =-a\n"
        for length in (*range(70), 5001)
    ]
    assert codec().encode(pa.array(texts)).to_pylist() == library().encode(texts)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n\r▁a;"), min_size=1))
def test_arbitrary_text_round_trips(texts):
    assert codec().decode_bytes(codec().encode(pa.array(texts))).to_pylist() == [
        text.encode() for text in texts
    ]


def test_edge_case_rows_round_trip(spark):
    model_path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        documents(spark, EDGE_CASE_ROWS).withColumnRenamed("n_chars", "piece_ids"),
        model_path,
    )
    rows = encoded_df.collect()
    assert all(
        row.round_trip
        and row.n_pieces == len(row.piece_ids)
        and bool(row.text) == bool(row.n_pieces)
        for row in rows
    )
    assert_passthrough_columns_unchanged(rows)
    decoded_df = decode_pieces(
        encoded_df.select("doc_id", "piece_ids"), model_path
    ).drop("piece_ids")
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    assert encode_pieces(documents(spark, []), model_path).collect() == []


def test_invalid_ids_decode_to_placeholders(spark):
    word_id = library().piece_to_id("▁the")
    lead_byte_id = library().piece_to_id("<0xC3>")
    ids_df = create_df(
        spark,
        "piece_ids array<int>",
        zip(
            [None, [1, word_id, 2], [word_id, lead_byte_id], [word_id, None, 10**6, -1]]
        ),
    )
    decoded_df = decode_pieces(ids_df, get_tokenizer_path(PIECE_MODEL)).select("text")
    assert_same_rows(decoded_df, zip(["", "the", "the\ufffd", "the" + " ⁇ " * 3]))


def test_sample_encoding_matches_sentencepiece_and_round_trips(spark):
    texts = {
        doc_id: text
        for doc_id, text, *_ in read_rows(get_sample_folder("sf0.001"), "documents")
    }
    encoded = piece_encodings(
        enable_production_settings(spark), str(get_sample_folder("sf0.001"))
    ).collect()
    assert {
        row.doc_id: library().decode(row.piece_ids) for row in encoded if row.round_trip
    } == texts
    assert all(row.piece_ids == library().encode(texts[row.doc_id]) for row in encoded)
