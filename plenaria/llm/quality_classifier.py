"""Score document quality with multiple-instance learning over passages, trained on document-level labels only.

Each text is split into equal-length passages of at most 64 words. Passages are encoded and combined by learned
attention pooling, so a low-quality section is not averaged out in a long text. The score depends only on the text, and
scoring requires no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm import attention
from plenaria.llm.adam import Weights
from plenaria.llm.batches import (
    hash_strings,
    map_texts,
    offsets,
    concat_ranges,
    split_words,
    segment_sums,
    to_utf8_buffer,
)
from plenaria.llm.columns import unique_column_name, sanitized_text, with_struct_fields

PASSAGE_WORDS = 64
DEFAULT_THRESHOLD = 0.7

# Bytes are counted by class. Class 0 covers all unlisted bytes, which are mostly non-ASCII.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 32
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 4
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 10_000,
    max_passages: int = 150_000,
    seed: int = 0,
) -> Weights:
    """Train a classifier on the documents whose ``label_col`` in ``labels`` is 0 or 1, joined on ``doc_id``.

    The network is fitted on the driver, using a seeded random sample of at most ``max_documents`` labelled documents and
    ``max_passages`` passages in total. Documents are never truncated, and the sample doesn't depend on partitioning.
    Null ids and labels are ignored, duplicate rows count once, and an id with conflicting labels is labelled 0. With no
    training data, the model scores every text as 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
    )
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    sampled_labels = valid_labels.groupBy("doc_id").agg(
        F.min(F.col(label_col).cast("float")).alias("label")
    )
    sampled_labels = sampled_labels.orderBy(*sort_keys).limit(max_documents)
    sample = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )

    def featurize(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        return pa.array(
            [
                bag.tobytes()
                for bag in np.split(bags.features, np.cumsum(bags.sizes)[:-1])
            ],
            pa.binary(),
        )

    examples = sample.orderBy(*sort_keys, "text").select(
        "label", map_texts(F.col("text"), featurize, "binary")
    )
    features = np.empty((max_passages, _NUM_FEATURES), np.float32)
    bag_sizes = []
    targets = []
    num_passages = 0
    for target, data in examples.toLocalIterator(prefetchPartitions=True):
        passages = np.frombuffer(data, np.float32).reshape(-1, _NUM_FEATURES)
        if num_passages + len(passages) <= max_passages:
            features[num_passages : num_passages + len(passages)] = passages
            bag_sizes.append(len(passages))
            targets.append(target)
            num_passages += len(passages)
    return attention.fit(
        attention.Bags(features[:num_passages], np.array(bag_sizes, int)),
        np.array(targets, np.float32),
        seed,
    )


def score_quality(docs: DataFrame, model: Weights) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``passage_weights`` (attention weights summing to 1) to ``docs``.

    Texts are never truncated. A null, empty or blank text is treated as one empty passage. Rows are scored
    independently, so identical texts get the same score regardless of other columns. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, bag_sizes = extract_passage_features(texts)
        outputs = attention.forward(
            model, attention.Bags(features.astype(np.float64), bag_sizes)
        )
        weights = pa.ListArray.from_arrays(
            offsets(bag_sizes), outputs.attention.astype(np.float32)
        )
        return pa.record_batch(
            {"score": outputs.probability.round(12), "passage_weights": weights}
        ).to_struct_array()

    return with_struct_fields(
        docs,
        map_texts(
            sanitized_text(), score_batch, "score double, passage_weights array<float>"
        ),
    )


def filter_by_quality_score(
    docs: DataFrame, model: Weights, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    row_col = unique_column_name(docs, "row")
    scored = score_quality(docs.select(F.struct("*").alias(row_col), "text"), model)
    return scored.filter(F.col("score") >= threshold).select(f"{row_col}.*")


def extract_passage_features(texts: pa.Array) -> attention.Bags:
    """Compute per-passage features: histograms of byte classes, word lengths and word hashes, size and repetition."""
    vocab, word_ids, word_counts = split_words(texts)
    bag_sizes = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    passage_index = concat_ranges(np.zeros_like(bag_sizes), bag_sizes)
    doc_passages = np.repeat(bag_sizes, bag_sizes)
    doc_words = np.repeat(word_counts, bag_sizes)
    lengths = (
        passage_index + 1
    ) * doc_words // doc_passages - passage_index * doc_words // doc_passages
    passage_ids = np.repeat(np.arange(len(lengths)), lengths)

    def normalised_histogram(
        values: np.ndarray, values_per_passage: np.ndarray, num_bins: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(lengths)) * num_bins, values_per_passage)
        flat_indices += values
        bin_counts = np.bincount(
            flat_indices, minlength=len(lengths) * num_bins
        ).reshape(-1, num_bins)
        return bin_counts / np.maximum(values_per_passage, 1)[:, None]

    byte_lengths = pc.binary_length(vocab).to_numpy()[word_ids]
    word_hashes = hash_strings(vocab)[word_ids]
    # Hash each word with the two before it. Seeding with the text index limits repeat detection to the same text.
    positions = concat_ranges(np.zeros_like(word_counts), word_counts)
    trigram_hashes = np.repeat(
        np.arange(len(word_counts), dtype=np.uint64), word_counts
    )
    for lag in range(3):
        trigram_hashes = trigram_hashes * _NGRAM_HASH_MULTIPLIER + np.roll(
            word_hashes, lag
        ) * (positions >= lag)
    histograms = [
        normalised_histogram(
            _BYTE_TO_CLASS[to_utf8_buffer(vocab.take(word_ids))[0]],
            segment_sums(byte_lengths, lengths),
            len(_BYTE_CLASSES) + 1,
        ),
        normalised_histogram(
            np.minimum(byte_lengths, _WORD_LENGTH_BINS) - 1, lengths, _WORD_LENGTH_BINS
        ),
        normalised_histogram(
            (word_hashes % _WORD_BUCKETS).astype(np.uint8), lengths, _WORD_BUCKETS
        ),
    ]
    scalar_features = [
        segment_sums(_is_duplicated(passage_ids * len(vocab) + word_ids), lengths)
        / np.maximum(lengths, 1),
        segment_sums(_is_duplicated(trigram_hashes), lengths) / np.maximum(lengths, 1),
        np.log((lengths + 1) / PASSAGE_WORDS),
        doc_passages == 1,
    ]
    return attention.Bags(
        np.column_stack([*map(np.sqrt, histograms), *scalar_features]).astype(
            np.float32
        ),
        bag_sizes,
    )


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask
