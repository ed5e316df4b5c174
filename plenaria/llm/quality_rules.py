"""Reject documents whose text statistics are outliers for their language and source.

Outlier detection is unsupervised and has no per-statistic thresholds. Each stratum's location and covariance are
estimated robustly, so that low-quality documents cannot mask themselves by skewing the estimates, and each document is
scored by its Mahalanobis distance. Texts are scanned once, using only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.llm.columns import indices, let, sanitized_text
from plenaria.llm.robust_covariance import (
    as_point,
    chi_square_quantile,
    consistency_factor,
    fit_mcd,
    with_mahalanobis_distance,
)
from plenaria.operators.joins import join_aggregate
from plenaria.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps each feature expression to its scale, a difference that is never significant. The log and arcsine square root
# transforms make lengths and proportions roughly normal. All features are ratios, so length alone creates no outliers.
_FEATURE_SCALES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.10,
}


def evaluate_quality(
    docs: DataFrame,
    strata: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.75,
    confidence: float = 0.999999,
    min_stratum_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the :data:`STATISTICS`, ``base_failed``, ``stratum``, ``distance`` and ``kept`` for each row.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_symbols`` counts ``#*$%&|<>``,
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words in five-word windows
    that occur more than once. A text fails the base rules if it has under 10 words (including null and empty texts) or
    over 20% repeated words. Such a text is rejected, has a null distance and is excluded from the estimates.

    Any other text is kept unless its distance exceeds the ``confidence`` quantile under a normal distribution with the
    stratum's minimum covariance determinant (MCD) estimate, fitted to the most concentrated ``support_fraction`` of its
    documents. A stratum with fewer than ``min_stratum_size`` such texts falls back to a coarser one by dropping
    ``strata`` columns from the right, up to the whole corpus. A null language or source is treated as a regular value.
    Duplicate rows are each counted and get the same result, ids are passed through, texts are never truncated, and empty
    input gives empty output.
    """
    path = F.array(*(F.col(name).cast("string") for name in strata)).cast(
        "array<string>"
    )
    stats = docs.select(
        "doc_id",
        path.alias("path"),
        F.inline(F.array(_compute_text_statistics(sanitized_text()))),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    point = as_point(
        [F.expr(feature) / scale for feature, scale in _FEATURE_SCALES.items()]
    )
    stats = materialize(
        stats.withColumns(
            {"base_failed": base_failed, "point": F.when(~base_failed, point)}
        )
    )

    valid_docs = stats.filter(~F.col("base_failed"))
    stratum_lookup = materialize(
        _choose_strata(valid_docs, len(strata), min_stratum_size)
    )
    points = valid_docs.select(
        F.explode(_ancestor_strata(len(strata))).alias("stratum"), "point"
    )
    points = materialize(
        points.join(stratum_lookup.select("stratum").distinct(), "stratum", "left_semi")
    )
    estimates = fit_mcd(points, len(_FEATURE_SCALES), support_fraction)

    scored = with_mahalanobis_distance(
        stats.join(stratum_lookup, "path", "left").join(estimates, "stratum", "left"),
        len(_FEATURE_SCALES),
    )
    squared_distance = F.col("squared_distance") / consistency_factor(
        len(_FEATURE_SCALES), support_fraction
    )
    is_inlier = squared_distance <= chi_square_quantile(
        confidence, len(_FEATURE_SCALES)
    )
    return scored.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        F.when(~F.col("base_failed"), F.col("stratum")).alias("stratum"),
        F.sqrt(squared_distance).alias("distance"),
        (~F.col("base_failed") & is_inlier).alias("kept"),
    )


def _ancestor_strata(depth: int) -> Column:
    """Return the strata that contain ``path`` as JSON arrays, ordered from the whole corpus to the most specific."""
    return F.array(
        *(F.to_json(F.slice("path", 1, length)) for length in range(depth + 1))
    )


def _choose_strata(
    valid_docs: DataFrame, depth: int, min_stratum_size: int
) -> DataFrame:
    """Map each ``path`` to the most specific ``stratum`` with enough documents, falling back to the whole corpus."""
    candidates = (
        valid_docs.groupBy("path")
        .count()
        .select("*", F.posexplode(_ancestor_strata(depth)).alias("level", "stratum"))
    )
    sizes = candidates.groupBy("stratum").agg(F.sum("count").alias("size"))
    eligible = join_aggregate(candidates, sizes, "stratum").filter(
        (F.col("size") >= min_stratum_size) | (F.col("level") == 0)
    )
    return eligible.groupBy("path").agg(F.max_by("stratum", "level").alias("stratum"))


def _compute_text_statistics(text: Column) -> Column:
    def build_stats(text: Column, words: Column, lines: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
        ]
        return F.struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    def tokenize_and_build_stats(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            words,
            lambda words: let(lines, lambda lines: build_stats(text, words, lines)),
        )

    return let(text, tokenize_and_build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts, so only those with duplicate hashes sort their n-grams for an exact count.
    """
    starts = indices(F.size(words) - (REPEAT_WINDOW - 1))

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    num_distinct_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
        )
    )
    exact_count = let(
        let(F.sort_array(F.transform(starts, to_ngram_struct)), find_repeated_starts),
        count_covered_words,
    )
    return F.when(
        num_distinct_hashes < F.size(words) - (REPEAT_WINDOW - 1), exact_count
    ).otherwise(0)
