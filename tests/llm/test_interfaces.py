"""Tests for model persistence and the command-line interface."""

from __future__ import annotations

from plenaria.llm.__main__ import main
from plenaria.llm.language_model import (
    LanguageModelConfig,
    score_documents,
    train_language_model,
)
from plenaria.llm.model_files import (
    load_language_model,
    load_weights,
    save_language_model,
    save_weights,
)
from plenaria.llm.quality_classifier import score_quality, train_quality_classifier
from plenaria.llm.token_files import read_token_files
from tests.llm.corpus import documents, create_df, generate_text, write_corpus
from tests.support.compare import assert_same_rows

ROWS = [(doc_id, generate_text(doc_id, 5 + 40 * (doc_id % 2))) for doc_id in range(8)]


def test_language_model_scores_match_after_save_and_load(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    model = train_language_model(
        docs_df, LanguageModelConfig(softmax_words=5, lexicon_words=20, sweeps=1)
    )
    save_language_model(model, str(tmp_path))
    assert_same_rows(
        score_documents(docs_df, load_language_model(spark, str(tmp_path))),
        score_documents(docs_df, model),
    )


def test_classifier_scores_match_after_save_and_load(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    model = train_quality_classifier(
        docs_df,
        create_df(spark, "labels", [(doc_id, doc_id % 2) for doc_id, _ in ROWS]),
    )
    save_weights(spark, model, f"{tmp_path}/model")
    assert_same_rows(
        score_quality(docs_df, load_weights(spark, f"{tmp_path}/model")),
        score_quality(docs_df, model),
    )


def test_cli_writes_result_table_and_token_files(spark, tmp_path):
    input_dir = write_corpus(tmp_path / "in", documents=ROWS)
    main(["stored_token_ids", f"--input={input_dir}", f"--output={tmp_path}"], spark)
    result_df = spark.read.parquet(f"{tmp_path}/result").select("doc_id", "start")
    assert result_df.count() == len(ROWS)
    assert_same_rows(
        read_token_files(spark, f"{tmp_path}/files").drop("ids"), result_df
    )
