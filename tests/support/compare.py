"""Compare a DataFrame with expected rows, or with the result of its query's reference SQL."""

from __future__ import annotations

import inspect
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from plenaria.schema import SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "BIGINT[]": "array<bigint>"}


def get_sql_path(query: Callable) -> Path:
    """Return the path of the reference SQL file for ``query``. The file may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return connection


def run_sql(folder: Path | str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(
    result: DataFrame, query: Callable, folder: Path | str, may_be_empty: bool = False
) -> None:
    """Assert that schema and rows match the reference SQL. Empty results would pass trivially, so they fail by default."""
    with connect(folder) as connection:
        expected = connection.sql(get_sql_path(query).read_text(encoding="utf-8"))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types)), (
            result.dtypes,
            expected.columns,
            types,
        )
        rows = expected.fetchall()
    assert rows or may_be_empty, f"these tables give {query.__name__} nothing to find"
    assert_same_rows(result, rows)


def assert_same_rows(result: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts = _count_rows(result.collect())
    expected_counts = _count_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected {unexpected[:5]}, {len(missing)} missing {missing[:5]}"


def _count_rows(rows: Iterable[tuple]) -> Counter:
    return Counter(tuple(map(_comparable, row)) for row in rows)


def _comparable(value):
    if isinstance(value, float):
        return f"{value:.9f}"
    return tuple(value) if isinstance(value, list) else value
