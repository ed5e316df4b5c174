"""Train a GRU language model on a full corpus and score entire documents with it.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A token's probability is the
probability of its class times its probability within the class. The most frequent words are binned into classes by
frequency, each with its own softmax. All other words are assigned a class by their last two bytes, and their
within-class probability is proportional to their add-one smoothed corpus count, with one count reserved for unseen
words. The vocabulary therefore covers the full corpus.

Training is data-parallel with parameter averaging. In each of a few rounds (``sweeps``), every task trains from the
current weights on the next slice of its documents, and the resulting weights are averaged. Each document is used
exactly once. Tasks receive only the weights and a size-bounded lexicon; counts of rarer words stay in a DataFrame and
are looked up through a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm import gru
from plenaria.llm.adam import Adam, Weights
from plenaria.llm.batches import (
    CHUNK_BYTES,
    TokenizedTexts,
    hash_strings,
    split_words,
    segment_sums,
    iter_text_chunks,
    to_utf8_buffer,
)
from plenaria.llm.columns import get_shuffle_partitions, sanitized_text
from plenaria.llm.parcels import pack_by_bucket, sum_by_key, unpack_rows
from plenaria.operators.frames import union_all
from plenaria.sources.scratch import materialize

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""
_FREQUENCY_CLASSES = 24
_SUFFIX_CLASSES = 47
_SUFFIX_BUCKETS = 1021
_ADAM_EPSILON = 1e-4

# Documents are keyed by id and content hash. Their statistics are summed over all words and duplicate rows.
_DOCUMENT_KEY = ["doc_id", "content"]
_DOCUMENT_STATS_SCHEMA = "doc_id long, content long, copies long, n_tokens long, n_known long, log_counts double, score double"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training hyperparameters. ``lexicon_words`` only trades task memory against shuffle volume."""

    hidden: int = 24
    embedding: int = 12
    softmax_words: int = 4096
    window: int = 16
    sweeps: int = 3
    learning_rate: float = 0.02
    seed: int = 0
    lexicon_words: int = 1 << 18


@dataclass(frozen=True)
class Lexicon:
    """The end token and the most frequent ``words``, with their ``counts`` and the word-to-symbol mapping."""

    words: pa.Array
    counts: np.ndarray
    classes: gru.SymbolClasses
    frequencies: np.ndarray

    def read(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Tokenize ``texts``. Return the tokens and each distinct token's symbol and lexicon index (-1 if absent)."""
        tokens = _tokenize(texts)
        word_ids = (
            pc.index_in(tokens.distinct, value_set=self.words).fill_null(-1).to_numpy()
        )
        softmax_size = int(self.classes.bounds[-1])
        return (
            tokens,
            np.where(
                (word_ids >= 0) & (word_ids < softmax_size),
                word_ids,
                softmax_size + _hash_suffixes(tokens.distinct),
            ),
            word_ids,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` holds ``word, count`` rows packed by bucket, covering ``distinct`` tokens whose counts sum to ``total``.
    """

    counts: DataFrame
    buckets: int
    total: int
    distinct: int
    lexicon: Lexicon
    weights: Weights


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count all tokens in ``docs`` and train a language model on them.

    Every row is used, including duplicates and rows with a null id. A null or empty text contributes only its end
    token, and long texts are not truncated. Empty input yields an untrained model that can still score any text.
    Counts are independent of how ``docs`` is partitioned; the weights vary slightly with partitioning.
    """
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(config.sweeps)).alias("sweep"),
        sanitized_text().alias("text"),
    )
    num_buckets = 4 * get_shuffle_partitions(docs.sparkSession)
    packed_counts = materialize(_count_tokens(texts.select("text"), num_buckets))
    token_counts = packed_counts.select(F.inline("rows"))
    total_tokens, vocab_size = token_counts.agg(F.sum("count"), F.count("*")).first()
    lexicon = _build_lexicon(token_counts, texts.count(), config)
    weights = gru.init_weights(
        lexicon.classes,
        lexicon.frequencies,
        config.hidden,
        config.embedding,
        config.seed,
    )
    for sweep in range(config.sweeps):
        sweep_texts = texts.filter(F.col("sweep") == sweep).select("text")
        weights = _train_epoch(
            sweep_texts,
            lexicon,
            weights,
            config.window,
            config.learning_rate / (sweep + 1),
        )
    return LanguageModel(
        packed_counts, num_buckets, total_tokens or 0, vocab_size, lexicon, weights
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``score`` is the model's log10 probability of the full, untruncated text. ``base_score`` is its log10 probability
    under an add-one smoothed unigram model with the same counts. ``n_known`` counts the tokens seen in training. A null
    or empty text is scored on its end token. Duplicate rows and rows with a null or non-unique id are each scored on
    their own text.
    """
    content_hash = F.xxhash64("doc_id", "text").alias("content")
    texts = docs.select(
        F.col("doc_id").cast("long"), content_hash, sanitized_text().alias("text")
    )
    stats_df = _add_rare_counts(_score_by_lexicon(texts, model), model)
    log_normalizer = F.col("n_tokens") * math.log10(model.total + model.distinct + 1)
    return stats_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "doc_id",
        F.expr("n_tokens div copies AS n_tokens"),
        F.expr("n_known div copies AS n_known"),
        ((F.col("log_counts") - log_normalizer) / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )


def _score_by_lexicon(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score ``texts``, treating out-of-lexicon words as unseen.

    Return rows packed by bucket: partial document statistics in ``figures``, and the words to look up in ``asked``.
    """
    lexicon = model.lexicon
    weights = model.weights
    num_buckets = model.buckets
    classes = model.lexicon.classes
    is_suffix_symbol = np.arange(len(classes.of_symbol)) >= classes.bounds[-1]
    log_class_size = np.log10(np.bincount(classes.of_symbol, lexicon.frequencies))[
        classes.of_symbol
    ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Larger chunks reduce the time steps spent on the longest document alone, at a batch size of one.
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            (distinct_tokens, codes, lengths), symbols, word_ids = lexicon.read(
                chunk["text"]
            )
            word_counts = np.where(word_ids >= 0, lexicon.counts[word_ids], 0)
            log_count = np.log10(word_counts + 1)
            within_class = np.where(
                is_suffix_symbol[symbols], log_count - log_class_size[symbols], 0
            )
            gru_log_probs = gru.log_probabilities(
                weights, classes, symbols.take(codes), lengths
            ) / math.log(10)
            log_counts = segment_sums(log_count.take(codes), lengths)
            scores = segment_sums(gru_log_probs + within_class.take(codes), lengths)
            stats = _build_stats_batch(
                chunk,
                1,
                lengths,
                segment_sums((word_counts > 0).take(codes), lengths),
                log_counts,
                scores,
            )

            is_rare = (word_ids < 0).take(codes)
            doc_keys = chunk.select(_DOCUMENT_KEY).take(
                np.repeat(np.arange(len(chunk)), segment_sums(is_rare, lengths))
            )
            rare_words = distinct_tokens.take(codes[is_rare])
            packed_batches = {
                "figures": pack_by_bucket(
                    stats, chunk["content"].to_numpy(), num_buckets
                ),
                "asked": pack_by_bucket(
                    doc_keys.append_column("word", rare_words),
                    hash_strings(rare_words),
                    num_buckets,
                ),
            }
            tables = [
                pa.table(batch.rename_columns(["bucket", name]))
                for name, batch in packed_batches.items()
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    lookup_field = "asked array<struct<doc_id long, content long, word string>>"
    return texts.mapInArrow(
        score_partition,
        f"bucket int, figures array<struct<{_DOCUMENT_STATS_SCHEMA}>>, {lookup_field}",
    )


def _add_rare_counts(packed_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up the counts of rare words and aggregate the final statistics per document.

    Each task holds its partition of the vocabulary in memory and streams any number of lookups against it.
    """
    num_buckets = model.buckets

    def lookup_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_batches = []
        for batch in batches:
            vocab_batches.append(unpack_rows(batch["rows"].drop_null()))
            vocab = pa.Table.from_batches(vocab_batches)
            lookups = unpack_rows(batch["asked"])
            word_counts = (
                vocab["count"]
                .take(pc.index_in(lookups["word"], value_set=vocab["word"]))
                .fill_null(0)
                .to_numpy()
            )
            log_count = np.log10(word_counts + 1)
            yield _build_stats_batch(
                lookups, 0, 0, np.sign(word_counts), log_count, log_count
            )
            yield unpack_rows(batch["figures"])

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for stats in sum_by_key(lookup_counts(batches), _DOCUMENT_KEY, partial=True):
            yield pack_by_bucket(stats, stats["content"].to_numpy(), num_buckets)

    def merge_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_by_key(
            (unpack_rows(batch["rows"]) for batch in batches), _DOCUMENT_KEY
        )

    copartitioned_df = (
        union_all([model.counts, packed_df])
        .repartition("bucket")
        .sortWithinPartitions(F.col("rows").isNull())
    )
    partial_stats_df = copartitioned_df.mapInArrow(
        compute_partial_stats,
        f"bucket int, rows array<struct<{_DOCUMENT_STATS_SCHEMA}>>",
    ).repartition("bucket")
    return partial_stats_df.mapInArrow(merge_stats, _DOCUMENT_STATS_SCHEMA)


def _build_stats_batch(
    documents: pa.RecordBatch, *values: np.ndarray | int
) -> pa.RecordBatch:
    columns = [
        *(documents[name] for name in _DOCUMENT_KEY),
        *(np.full(len(documents), value) for value in values),
    ]
    return pa.record_batch(
        columns, names=[field.split()[0] for field in _DOCUMENT_STATS_SCHEMA.split(",")]
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts.cast(pa.string())))
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.distinct))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])]),
        codes,
        words.counts + 1,
    )


def _count_tokens(texts: DataFrame, num_buckets: int) -> DataFrame:
    def sum_and_pack(
        counts: Iterator[pa.RecordBatch], partial: bool
    ) -> Iterator[pa.RecordBatch]:
        return (
            pack_by_bucket(totals, hash_strings(totals["word"]), num_buckets)
            for totals in sum_by_key(counts, ["word"], partial)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized_chunks = (
            _tokenize(chunk["text"]) for chunk in iter_text_chunks(batches)
        )
        counts = (
            pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
            )
            for tokens in tokenized_chunks
        )
        return sum_and_pack(counts, partial=True)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_and_pack(
            (unpack_rows(batch["rows"]) for batch in batches), partial=False
        )

    schema = "bucket int, rows array<struct<word string, count long>>"
    return (
        texts.mapInArrow(count_partition, schema)
        .repartition("bucket")
        .mapInArrow(merge_counts, schema)
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Return the last two bytes of each word as an integer, modulo ``_SUFFIX_BUCKETS``.

    Must match the SQL expression in :func:`_build_lexicon`.
    """
    data, bounds = to_utf8_buffer(words)
    data = np.concatenate([np.zeros(2, np.uint8), data])
    penultimate_byte = np.where(np.diff(bounds) > 1, data[bounds[1:]], 0).astype(
        np.int32
    )
    return (penultimate_byte * 256 + data[bounds[1:] + 1]) % _SUFFIX_BUCKETS


def _build_lexicon(
    token_counts: DataFrame, num_end_tokens: int, config: LanguageModelConfig
) -> Lexicon:
    words = token_counts.filter(F.col("word") != _END_TOKEN)
    count = F.col("count")
    lexicon_size = max(config.lexicon_words, config.softmax_words)
    histogram = (
        words.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(count.desc())
        .limit(lexicon_size + 1)
        .toArrow()
    )

    def find_cutoff(max_words: int) -> int:
        """Return the lowest count that at most ``max_words`` words exceed."""
        index = np.searchsorted(
            np.cumsum(histogram["words"].to_numpy()), max_words, side="right"
        )
        return histogram["count"][index].as_py() if index < len(histogram) else 0

    top_words = (
        words.filter(count > find_cutoff(lexicon_size))
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    word_counts = np.concatenate([[num_end_tokens], top_words["count"].to_numpy()])
    softmax_cutoff = max(find_cutoff(config.softmax_words), 1)
    word_freqs = (
        word_counts[: 1 + np.count_nonzero(word_counts[1:] > softmax_cutoff)] + 1.0
    )

    suffix_bucket = F.expr(
        f"int(conv(hex(substring(binary(word), -2)), 16, 10)) % {_SUFFIX_BUCKETS}"
    ).alias("ending")
    tail_counts = (
        words.filter(count <= softmax_cutoff)
        .groupBy(suffix_bucket)
        .agg(F.sum(count + 1).alias("mass"))
        .toArrow()
    )
    unseen_mass = np.arange(_SUFFIX_BUCKETS) < _SUFFIX_CLASSES
    suffix_freqs = (
        np.bincount(
            tail_counts["ending"].to_numpy(),
            tail_counts["mass"].to_numpy(),
            _SUFFIX_BUCKETS,
        )
        + unseen_mass
    )

    # Binning by equal sums of sqrt(frequency) minimizes the expected softmax size.
    cumulative_mass = np.cumsum(np.sqrt(word_freqs))
    _, class_starts, word_classes = np.unique(
        np.ceil(cumulative_mass / cumulative_mass[-1] * _FREQUENCY_CLASSES), True, True
    )
    symbol_to_class = np.concatenate(
        [word_classes, len(class_starts) + np.arange(_SUFFIX_BUCKETS) % _SUFFIX_CLASSES]
    ).astype(np.uint8)
    vocab = pa.concat_arrays(
        [pa.array([_END_TOKEN]), top_words["word"].combine_chunks().cast(pa.string())]
    )
    return Lexicon(
        vocab,
        word_counts,
        gru.SymbolClasses(symbol_to_class, np.append(class_starts, len(word_freqs))),
        np.concatenate([word_freqs, suffix_freqs]),
    )


def _train_epoch(
    texts: DataFrame,
    lexicon: Lexicon,
    initial_weights: Weights,
    window: int,
    learning_rate: float,
) -> Weights:
    """Train on each partition from ``initial_weights`` and average the results, weighted by token count."""
    softmax_ids = np.arange(lexicon.classes.bounds[-1])
    lexicon = replace(
        lexicon,
        words=lexicon.words.take(softmax_ids),
        counts=lexicon.counts[softmax_ids],
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {name: value.copy() for name, value in initial_weights.items()}
        optimizer = Adam(weights, _ADAM_EPSILON)
        num_tokens = 0
        for chunk in iter_text_chunks(batches):
            tokens, symbols, _ = lexicon.read(chunk["text"])
            gru.train(
                weights,
                optimizer,
                lexicon.classes,
                symbols[tokens.codes],
                window,
                learning_rate,
            )
            num_tokens += len(tokens.codes)
        if num_tokens:
            yield _vector_to_batch(
                num_tokens
                * np.concatenate(
                    [*(value.ravel() for value in weights.values()), [1.0]]
                )
            )

    num_reducers = math.isqrt(get_shuffle_partitions(texts.sparkSession))
    partial_sums = (
        texts.mapInArrow(train_partition, "vector binary")
        .repartition(num_reducers)
        .mapInArrow(_sum_vectors, "vector binary")
    )
    vectors = [np.frombuffer(row.vector) for row in partial_sums.collect()]
    if not vectors:
        return initial_weights
    *weighted_sums, total_tokens = np.split(
        sum(vectors), np.cumsum([value.size for value in initial_weights.values()])
    )
    return {
        name: (weighted_sum / total_tokens)
        .reshape(initial_weights[name].shape)
        .astype(np.float32)
        for name, weighted_sum in zip(initial_weights, weighted_sums)
    }


def _vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"vector": pa.array([vector.tobytes()], pa.binary())})


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = (
        np.frombuffer(vector.as_py()) for batch in batches for vector in batch["vector"]
    )
    if (first := next(vectors, None)) is not None:
        yield _vector_to_batch(sum(vectors, first))
