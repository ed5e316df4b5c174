"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains ``labels.parquet`` and
``benchmark.parquet``. Each stage processes the full output of the previous one, and all but the last preserve the input
columns. See each stage's operator for how it handles nulls, duplicate rows, long texts and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria import build_session
from plenaria.llm.boilerplate import drop_boilerplate
from plenaria.llm.decontamination import drop_contaminated
from plenaria.llm.near_duplicates import drop_near_duplicates
from plenaria.llm.pieces import encode_pieces
from plenaria.llm.quality_classifier import filter_by_quality_score
from plenaria.llm.queries import PIECE_MODEL, train_quality_model, read_table
from plenaria.llm.word_cache import get_tokenizer_path
from plenaria.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.7 with a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality_score(docs, train_quality_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, recompute ``n_chars``, and drop documents that become blank.

    Duplicate texts are counted once, so they reach the deduplication stage, which keeps one copy.
    """
    packed_df = docs.select(F.struct("*").alias("row"), "source", "text")
    cleaned_df = drop_boilerplate(packed_df, copies_count_once=True)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = cleaned_df.filter(
        F.col("text").rlike(r"\S") | F.col("text").eqNullSafe(F.col("row.text"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of near-duplicates (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip``, which indicates whether the ids decode back to the text."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the encoded documents",
    )
    options = parser.parse_args()
    run(build_session(), options.input).write.parquet(options.output)
