"""Detect and remove benchmark contamination in a training corpus, using only DataFrame functions.

The hashes of the benchmark's word n-grams are broadcast. Document n-grams are filtered against them map-side, so only
candidate matches are shuffled. Candidates are then verified by an exact join on the words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.llm.columns import (
    broadcast_if_small,
    unique_column_name,
    indices,
    let,
    row_key,
    sanitized_text,
    join_document_results,
    remove_positions,
)
from plenaria.sources.scratch import materialize

WINDOW_WORDS = 10

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# List characters individually: Java regex matches them with one table lookup, but checks ranges sequentially.
_SEPARATOR_CHAR_CLASS = "".join(f"\\x{ord(character):02X}" for character in _SEPARATORS)
# N-grams are extracted from overlapping segments with this stride, so that no row carries an entire long text.
_SEGMENT_WORDS = 64


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each row of ``docs`` with its n-gram overlap with ``benchmark(item_id, text)``.

    Matching is case-insensitive for ASCII letters. An item contributes its n-grams of ``window`` words, or its full
    text if it is shorter. A document word is a hit if it is part of any matching n-gram. The added columns are
    ``n_words``, ``hit_words`` (ascending 0-based word positions), ``item_ids`` (sorted) and ``contaminated``.

    Null and empty texts have no words: such documents are clean, and such items match nothing. Items with a null id
    produce hits but are omitted from ``item_ids``, and duplicate items are listed once. Duplicate documents and those
    with a null or non-unique id are each evaluated on their own text, regardless of length. With an empty benchmark,
    all documents are clean.
    """
    hits = _find_contamination(docs, benchmark, window)
    counted_df = docs.withColumn(
        "n_words",
        F.size(
            F.array_remove(F.split(sanitized_text(), f"[{_SEPARATOR_CHAR_CLASS}]+"), "")
        ).cast("long"),
    )

    def build_columns(hit: Column) -> dict[str, Column]:
        array_columns = {
            name: F.coalesce(hit[name], F.array()) for name in ("hit_words", "item_ids")
        }
        return array_columns | {"contaminated": hit.isNotNull()}

    return join_document_results(counted_df, row_key("text"), hits, build_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`mark_contamination` would not flag, unchanged."""
    join_key = unique_column_name(docs, "hit_key")
    hits = broadcast_if_small(
        _find_contamination(docs, benchmark, window).select(
            F.col("key").alias(join_key)
        ),
        row_bytes=96,
    )
    return docs.join(hits, row_key("text") == F.col(join_key), "left_anti")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows of ``docs``, with contaminated words and their trailing separators removed from ``text``.

    The remaining text keeps its case and spacing, and a null text stays null.
    """
    leading_separators = F.regexp_extract("text", f"^[{_SEPARATOR_CHAR_CLASS}]*", 0)
    words = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATOR_CHAR_CLASS}]+[{_SEPARATOR_CHAR_CLASS}]*"), 0
    )

    def build_columns(hit: Column) -> dict[str, Column]:
        cleaned_text = F.concat(
            leading_separators,
            F.array_join(remove_positions(words, hit["hit_words"]), ""),
        )
        return {"text": F.when(hit.isNotNull(), cleaned_text).otherwise(F.col("text"))}

    return join_document_results(
        docs,
        row_key("text"),
        _find_contamination(docs, benchmark, window).drop("item_ids"),
        build_columns,
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``key, hit_words, item_ids`` for each contaminated document."""
    benchmark_ngrams = materialize(_build_benchmark_ngrams(benchmark, window))
    ngram_lengths = sorted(
        benchmark_ngrams.agg(F.collect_set(F.size("words"))).first()[0]
    ) or [window]
    hashes = broadcast_if_small(
        benchmark_ngrams.select(F.xxhash64("words").alias("hash"))
    )
    candidates = _build_document_ngrams(docs, ngram_lengths).join(
        hashes, F.xxhash64("words") == F.col("hash"), "left_semi"
    )
    matches = materialize(candidates).join(benchmark_ngrams, "words")
    hit_positions = F.sequence("start", F.col("start") + F.size("words") - 1)

    def collect_union(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    hits = matches.groupBy("key").agg(
        collect_union(hit_positions).alias("hit_words"),
        collect_union("item_ids").alias("item_ids"),
    )
    return materialize(hits)


def _words() -> Column:
    normalized = F.translate(
        sanitized_text(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    def extract_ngrams(words: Column) -> Column:
        num_ngrams = F.greatest(
            F.size(words) - (window - 1), F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            indices(num_ngrams), lambda start: F.slice(words, start + 1, window)
        )

    ngrams_df = benchmark.select(
        "item_id", F.explode(let(_words(), extract_ngrams)).alias("words")
    )
    return ngrams_df.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))


def _build_document_ngrams(docs: DataFrame, ngram_lengths: list[int]) -> DataFrame:
    """Return ``key, start, words`` for every word n-gram whose length is in ``ngram_lengths``."""

    def split_segments(words: Column) -> Column:
        segment_length = _SEGMENT_WORDS + max(ngram_lengths) - 1
        return F.transform(
            indices(F.size(words), _SEGMENT_WORDS),
            lambda start: F.slice(words, start + 1, segment_length),
        )

    segments_df = docs.select(
        row_key("text").alias("key"),
        F.posexplode(let(_words(), split_segments)).alias("number", "stretch"),
    )
    start_offsets = indices(
        F.least(F.size("stretch") - F.col("length") + 1, F.lit(_SEGMENT_WORDS))
    )
    exploded_df = segments_df.withColumn(
        "length", F.explode(F.lit(ngram_lengths))
    ).withColumn("offset", F.explode(start_offsets))
    return exploded_df.select(
        "key",
        (F.col("number") * _SEGMENT_WORDS + F.col("offset")).alias("start"),
        F.slice("stretch", F.col("offset") + 1, F.col("length")).alias("words"),
    )
