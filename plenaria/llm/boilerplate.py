"""Remove boilerplate lines that repeat across a site's pages, such as menus, banners and licence notices.

Lines are counted per host as 64-bit hashes, with partial aggregation before the shuffle, so neither a very large host
nor a line that appears on every page causes skew. Each host's boilerplate is stored as one sorted array of hashes.
Regardless of the page count, its length is at most the host's average lines per page divided by ``max_ratio``. Spark
broadcasts the arrays if they are small, which avoids shuffling the text, and otherwise joins on host and splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.llm.columns import let, join_document_results
from plenaria.operators.joins import join_aggregate
from plenaria.sources.scratch import materialize


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove boilerplate from ``text`` and add ``n_lines`` (before removal) and ``n_dropped_lines``. Keeps all rows.

    Lines are split on ``\\n`` and matched exactly. A line is boilerplate for a host if it appears on more than
    ``max_ratio`` of the host's pages and on at least ``min_pages`` pages, which protects small sites. All of its
    occurrences on that host are removed. A line is counted at most once per page, and blank lines are always kept.

    Every row counts as a page, including duplicates and rows with a null id. With ``copies_count_once``, identical
    texts on a host count as one page, so that a heavily duplicated article is not mistaken for boilerplate. Rows with a
    null host are grouped as one host. Null and empty texts count as pages, have zero lines and are left unchanged. A
    text containing only boilerplate becomes empty. Long texts are not truncated, and empty input returns no rows.
    """
    host = F.array(host)
    pages_df = docs.select(host.alias("host"), F.xxhash64("text").alias("page"), "text")
    page_count = F.count_distinct("page") if copies_count_once else F.count("*")
    line_hashes = F.transform(
        _split_lines(), lambda line: F.when(line.rlike(r"\S"), F.xxhash64(line))
    )

    host_totals_df = pages_df.groupBy("host").agg(page_count.alias("total"))
    lines_df = pages_df.select(
        "host", "page", F.explode(F.array_distinct(line_hashes)).alias("line")
    ).dropna(subset="line")
    repeated_df = (
        lines_df.groupBy("host", "line")
        .agg(page_count.alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    boilerplate_df = join_aggregate(repeated_df, host_totals_df, "host").filter(
        F.col("pages") / F.col("total") > max_ratio
    )
    lookup_df = boilerplate_df.groupBy(F.col("host").alias("key")).agg(
        F.sort_array(F.collect_list("line")).alias("hashes")
    )
    return join_document_results(
        docs, host, materialize(lookup_df), _build_cleaned_columns
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _build_cleaned_columns(found: Column) -> dict[str, Column]:
    content_lines = F.filter(
        _split_lines(),
        lambda line: ~_sorted_array_contains(found["hashes"], F.xxhash64(line)),
    )
    dropped_count = F.when(
        found.isNotNull(), F.array_size(_split_lines()) - F.array_size(content_lines)
    )
    return {
        "text": F.when(found.isNotNull(), F.array_join(content_lines, "\n")).otherwise(
            F.col("text")
        ),
        "n_lines": F.when(F.col("text") != "", F.size(_split_lines()))
        .otherwise(0)
        .cast("long"),
        "n_dropped_lines": F.zeroifnull(dropped_count).cast("long"),
    }


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership with binary search, which avoids quadratic cost on very long pages of boilerplate."""
    bits = F.sequence(F.log2(F.size(sorted_array)).cast("int") + 1, F.lit(0))

    def binary_search(target: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        return F.get(sorted_array, F.aggregate(bits, F.lit(0), advance)) == target

    return let(value, binary_search)
