"""End-to-end tests that each pipeline stage removes the bad data injected for it and preserves clean documents."""

from __future__ import annotations

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from plenaria.llm.queries import PIECE_MODEL
from plenaria.llm.word_cache import get_tokenizer_path
from plenaria.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passthrough_columns_unchanged,
    documents,
    generate_text,
    write_corpus,
)
from tests.support.tables import enable_production_settings

CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 30 + 5 * (doc_id % 60)) for doc_id in range(100, 160)
}
# Synthetic spam.
JUNK_DOCS = {
    doc_id: generate_text(doc_id, 30 + 5 * (doc_id % 60)).upper().replace(" ", "!! ")
    for doc_id in range(200, 230)
}
LABELS = [
    *((doc_id, 1) for doc_id in CLEAN_DOCS),
    *((doc_id, 0) for doc_id in JUNK_DOCS),
]
BENCHMARK_QUESTION = generate_text(999, 25)


def test_removes_injected_bad_data_and_keeps_clean_documents(spark, tmp_path):
    texts = JUNK_DOCS | {
        doc_id: f"Home and news\n{text}" if doc_id % 2 else text
        for doc_id, text in CLEAN_DOCS.items()
    }
    texts |= dict.fromkeys(range(300, 310), CLEAN_DOCS[110]) | {
        310: f"{CLEAN_DOCS[112]} Adendum.",
        311: "Home and news",
    }
    texts[320] = f"{generate_text(320, 100)} {BENCHMARK_QUESTION}"
    rows = [(doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()]
    input_dir = write_corpus(
        tmp_path, documents=rows, labels=LABELS, benchmark=[(1, BENCHMARK_QUESTION)]
    )

    result = corpus_pipeline.run(enable_production_settings(spark), input_dir).collect()
    decoder = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    assert {row.doc_id: decoder.decode(row.piece_ids) for row in result} == CLEAN_DOCS
    assert len(result) == len(CLEAN_DOCS) and all(
        row.round_trip and row.n_chars == len(row.text) for row in result
    )


def test_every_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, tmp_path
):
    input_dir = write_corpus(
        tmp_path,
        documents=(CLEAN_DOCS | JUNK_DOCS).items(),
        labels=LABELS,
        benchmark=[(1, BENCHMARK_QUESTION)],
    )
    docs_df = documents(spark, EDGE_CASE_ROWS)
    sizes = []
    for _, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, input_dir))
        assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        assert_passthrough_columns_unchanged(result_df.collect())
        sizes.append((result_df.count(), len(result_df.columns) - len(docs_df.columns)))
    assert sizes[0][1] == 0 and sizes[1:] == [(13, 0), (10, 0), (13, 0), (13, 3)]


def test_empty_inputs_produce_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
