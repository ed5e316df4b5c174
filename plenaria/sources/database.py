"""A conference database as a set of DataFrames, read with the declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from copy import copy
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from plenaria.schema import FEEDS, RELATIONS, SCHEMAS, id_column
from plenaria.sources.warehouse import Warehouse


class Database:
    """A snapshot of the tables. Each table is opened lazily on first access.

    ``db["sessions"]`` returns a table as stored. ``db["talks"]``, ``db["extras"]``, ``db["assignments"]`` and
    ``db["hostings"]`` are filtered views of ``agenda`` and ``conference_links``.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self._open_table(name)
        relation = RELATIONS[name]
        return self._open_table(relation.table).filter(relation.applies)

    def __contains__(self, name: str) -> bool:
        try:
            self[name]
        except (KeyError, AnalysisException):
            return False
        return True

    def once(self, name: str, *columns: Column | str) -> DataFrame:
        """Select the row id and ``columns`` from a table or relation, deduplicating redelivered feed rows."""
        table = name if name in SCHEMAS else RELATIONS[name].table
        df = self[name].select(id_column(table), *columns)
        return df.distinct() if table in FEEDS else df

    def with_tables(self, **tables: DataFrame) -> Database:
        """Return a snapshot with the given tables replaced."""
        return Database(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def updated_from(self, warehouse: Warehouse) -> Database:
        """Return a snapshot in which the tables currently committed to ``warehouse`` take precedence."""
        snapshot = copy(warehouse)
        return Database(
            self.spark,
            lambda name: snapshot.read(name) if name in snapshot else self[name],
        )


Source = str | os.PathLike | Mapping[str, DataFrame] | Database


def open_database(spark: SparkSession, source: Source) -> Database:
    """Open a folder of ``<table>.parquet`` inputs, a job's output folder, or a mapping of table names to DataFrames."""
    if isinstance(source, Database):
        return source
    if isinstance(source, Mapping):
        return Database(spark, source.__getitem__)
    input_db = Database(
        spark,
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            f"{source}/{name}.parquet"
        ),
    )
    return input_db.updated_from(Warehouse(spark, source))
