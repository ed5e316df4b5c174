"""Small test corpora. All texts are synthetic, including the low-quality and malformed ones."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_rows, get_sql_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = """
key found own_key found_key fields row lane copy place draw stratum host page line hashes word words count id group
label path point hit_key listed_id content file ids sweep start length offset hash a.b
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an el ir ost ung".split()
_COMMON_WORDS = "the of and to in is it on as by".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences and lines of synthetic words. Each seed produces a different text."""
    rng = random.Random(seed)
    parts = []
    starts_sentence = True
    for _ in range(n_words):
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2])[0]
        parts += [word.capitalize() if starts_sentence else word, separator]
        starts_sentence = "." in separator
    return "".join(parts).strip()


LONG_TEXT = generate_text(-1, 30_000)

# Covers nulls in every column, empty, whitespace-only and very long texts, and duplicate rows, texts and ids.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (4, LONG_TEXT, None, "a"),
    (5, generate_text(5, 60), "en", "a"),
    (5, generate_text(5, 60), "en", "a"),
    (6, generate_text(5, 60), "de", "b"),
    (7, generate_text(7, 40), "en", "b"),
    (7, generate_text(8, 40), "en", "b"),
    (None, generate_text(9, 50), "en", "b"),
    (None, None, None, None),
    (
        -(2**63),
        "Élan  İ \u212a a\u00a0b \u2003 ▁x \U0001f331\x00 don't\r\n\r\nEnd ",
        "fr",
        "",
    ),
    (2**63 - 1, "One", "en", "a"),
]


def table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, padding rows that are shorter than ``schema`` with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(schema, rows)).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame that also has each column in :data:`PASSTHROUGH_COLUMNS`, set to its own name."""
    return create_df(spark, "documents", rows).withColumns(
        {name: F.lit(name) for name in PASSTHROUGH_COLUMNS}
    )


def assert_passthrough_columns_unchanged(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: Path, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{name}.parquet").to_pylist()
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_sql(
    spark: SparkSession, query: Callable, folder: Path | str
) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        expected = connection.sql(get_sql_path(query).read_text())
        result = query(spark, str(folder))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
