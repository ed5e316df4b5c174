"""Run each corpus operator with its production settings on a directory of ``<table>.parquet`` files or archives."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.llm.adam import Weights
from plenaria.llm.arc import convert_arc, read_arc_files
from plenaria.llm.boilerplate import drop_boilerplate
from plenaria.llm.decontamination import mark_contamination
from plenaria.llm.language_model import score_documents, train_language_model
from plenaria.llm.minhash import MinHasher
from plenaria.llm.near_duplicates import find_near_duplicates
from plenaria.llm.pieces import encode_pieces
from plenaria.llm.quality_classifier import (
    DEFAULT_THRESHOLD,
    score_quality,
    train_quality_classifier,
)
from plenaria.llm.quality_rules import evaluate_quality
from plenaria.llm.sharding import write_shards
from plenaria.llm.token_files import read_token_files, write_token_files
from plenaria.llm.word_cache import get_tokenizer_path
from plenaria.sources.scratch import get_shared_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_LANGUAGE_MODEL_FOLDS = 7
_CLASSIFIER_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the cluster's shared directory, for jobs run without an explicit output path."""
    return f"{get_shared_folder(spark)}/{name}-{uuid4().hex}"


def quality_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's text statistics and flag the outliers for each language and source."""
    evaluated = evaluate_quality(read_table(spark, source, "documents"))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_columns, "n_capitals", "n_lines", "stratum", "distance"
    )


def boilerplate_free_texts(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that appear on over 1% of a source's pages, and count the lines dropped from each document."""
    cleaned = drop_boilerplate(read_table(spark, source, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def mixture_shards(
    spark: SparkSession, source: str, output: str | None = None, shards: int = 40
) -> DataFrame:
    """Write the documents to shards with equal row counts and the same mixture, and return each one's shard and slot.

    ``size`` is the text's length in UTF-8 bytes plus 16 for its id and length fields. ``grown_shard`` is always null,
    because adding a shard changes every existing shard.
    """
    sharded = write_shards(
        read_table(spark, source, "documents"),
        output or new_output_path(spark, "shards"),
        shards,
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matched item ids."""
    marked = mark_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), MinHasher(threshold=0.85)
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models trained with 1/7 of them held out."""
    docs = read_table(spark, source, "documents")
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def train_quality_model(spark: SparkSession, source: str) -> Weights:
    """Train the quality classifier on the ``labels`` table, holding out a quarter of the labels."""
    labels = read_table(spark, source, "labels").filter(
        ~_is_held_out(_CLASSIFIER_FOLDS)
    )
    return train_quality_classifier(read_table(spark, source, "documents"), labels)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, prediction at threshold 0.7 and highest-weighted passage (zero-based)."""
    scored = score_quality(
        read_table(spark, source, "documents"), train_quality_model(spark, source)
    )
    return scored.select(
        "doc_id",
        _is_held_out(_CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.size("passage_weights").alias("n_passages"),
        (F.array_position("passage_weights", F.array_max("passage_weights")) - 1).alias(
            "top_passage"
        ),
    )


def stored_token_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset, length and checksum."""
    output = output or new_output_path(spark, "tokens")
    write_token_files(
        read_table(spark, source, "documents"),
        output,
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    return read_token_files(spark, output, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def piece_encodings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_table(spark, source, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "n_pieces", "piece_ids", "round_trip")


def converted_archives(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert a directory of ARC files to WARC, and return a report of the corrupt data that was skipped."""
    return convert_arc(
        read_arc_files(spark, source), output or new_output_path(spark, "warc")
    )


def _is_held_out(num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(_HELD_OUT_FOLD)
