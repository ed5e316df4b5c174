"""Test that token files round-trip the tokenizer's ids exactly, in document order."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plenaria.llm import varbyte
from plenaria.llm.queries import BYTE_TOKENIZER, stored_token_ids
from plenaria.llm.token_files import (
    MANIFEST_FILE,
    _build_text_encoder,
    read_token_files,
    write_token_files,
)
from plenaria.llm.word_cache import ID_LIST_TYPE, WordCache, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import enable_production_settings, get_sample_folder

# Text fragments that could make a word's token ids depend on the adjacent words.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u3000aZ7é語.'\U0001f331",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def library(name: str = BYTE_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def word_by_word():
    return _build_text_encoder(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_bytes())


def ids_of(text: str | None, name: str = BYTE_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def test_varbyte_encodes_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = varbyte.encode(np.array([1, 256, 65_536, 2**32 - 1, 255]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255, 0, 0, 0])


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(2**bits // 2, 2**bits - 1))
    )
)
def test_varbyte_round_trips_uint32_values(values):
    assert (
        varbyte.decode(
            *varbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert word_by_word()(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_full_cache_evicts_words_without_changing_ids(max_bytes):
    cache_misses = Counter()

    def encode_as_bytes(words: pa.Array) -> pa.Array:
        cache_misses.update(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], ID_LIST_TYPE
        )

    word_cache = WordCache(encode_as_bytes, max_bytes)
    for text in (generate_text(seed % 2, 200) for seed in range(4)):
        assert word_cache.encode(pa.array(["skipped", text])[1:]).to_pylist() == [
            list(text.encode())
        ]
    assert max(cache_misses.values()) == (1 if max_bytes else 2)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name):
    folder = tmp_path / "with space"
    write_token_files(
        documents(spark, EDGE_CASE_ROWS[::-1]),
        str(folder),
        get_tokenizer_path(name),
        end_id=70_000,
        files=3,
    )
    stored_df = read_token_files(spark, str(folder))
    expected = [
        (doc_id, [*ids_of(text, name), 70_000]) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(stored_df.drop("start"), expected)

    sorted_rows = stored_df.orderBy("start").collect()
    assert [row.doc_id for row in sorted_rows] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.start for row in sorted_rows] == [
        0,
        *np.cumsum([len(row.ids) for row in sorted_rows[:-1]]),
    ]
    counts = Counter(token_id for _, ids in expected for token_id in ids)
    manifest = json.loads((folder / MANIFEST_FILE).read_text())
    assert manifest["id_of_rank"] == sorted(
        counts, key=lambda token_id: (-counts[token_id], token_id)
    )
    assert len(manifest["files"]) == 3


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER)
        )


@pytest.mark.parametrize("kept_bytes", [0, -1])
def test_reading_truncated_file_raises(spark, tmp_path, kept_bytes):
    write_token_files(
        documents(spark, [(1, "Some words")]),
        str(tmp_path),
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    (file,) = tmp_path.glob("*.svb")
    file.write_bytes(file.read_bytes()[:kept_bytes])
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_sample_is_stored_losslessly_in_under_two_bytes_per_token(spark, tmp_path):
    expected, token_offset = [], 0
    for doc_id, text, *_ in sorted(
        read_rows(get_sample_folder("sf0.001"), "documents")
    ):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, token_offset, len(ids), crc32(ids.tobytes())))
        token_offset += len(ids)
    assert_same_rows(
        stored_token_ids(
            enable_production_settings(spark),
            str(get_sample_folder("sf0.001")),
            str(tmp_path),
        ),
        expected,
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.svb")) < 1.7 * token_offset
    )
