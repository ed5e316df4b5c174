"""Profiling of raw input: column statistics, and type coercion of the text fields in requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.parsing import read_date, read_int, read_time
from plenaria.operators.frames import union_all
from plenaria.schema import TABLES, TEXT
from plenaria.sources.database import Source, open_database
from plenaria.sources.footers import verify_schemas
from plenaria.sources.requests import FIELD_PARSERS

_VALUE_PARSERS = {
    "int_value": read_int,
    "date_value": read_date,
    "time_value": read_time,
}


def scan_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column in a single pass per table, failing if a file does not match the declared schema.

    Columns: ``table_name, column_name, n_rows, n_null, max_length``. ``max_length`` is null for non-text columns.
    """
    db = open_database(spark, source)
    verify_schemas(db, TABLES)
    return union_all(_profile_table(db[table], table) for table in TABLES)


def coerce_types(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the integer, date and time fields of requests from text, flagging values that cannot be parsed.

    One row per request and non-null field. Columns: ``seq, field_name, readable, int_value, date_value, time_value``.
    """
    requests = open_database(spark, source).once(
        "requests", *(f"payload.{name}" for name in FIELD_PARSERS)
    )
    raw_values = requests.unpivot(
        "seq", list(FIELD_PARSERS), "field_name", "text"
    ).filter("text IS NOT NULL")

    def parse_with(parser: Callable[[str], Column]) -> Column:
        fields = [name for name in FIELD_PARSERS if FIELD_PARSERS[name] is parser]
        return F.when(F.col("field_name").isin(fields), parser("text"))

    parsed = raw_values.withColumns(
        {column: parse_with(parser) for column, parser in _VALUE_PARSERS.items()}
    )
    is_readable = (
        F.col("int_value").isNotNull()
        | F.col("date_value").isNotNull()
        | F.col("time_value").isNotNull()
    )
    return parsed.select(
        "seq", "field_name", is_readable.alias("readable"), *_VALUE_PARSERS
    )


def _profile_table(df: DataFrame, table: str) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(field.name)).alias("n_null"),
            (
                F.max(F.length(field.name))
                if field.dataType == TEXT
                else F.lit(None).cast("int")
            ).alias("max_length"),
        )
        for field in TABLES[table]
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(
        F.lit(table).alias("table_name"), F.inline("columns")
    )
