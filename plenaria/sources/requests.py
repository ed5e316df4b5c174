"""Typed views of the request log. Each view deduplicates redeliveries, leaving one row per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import any_of
from plenaria.functions.parsing import read_date, read_int, read_time
from plenaria.schema import ENTITIES, PAYLOAD_FIELDS, TABLES
from plenaria.sources.database import Database

FIELD_PARSERS = {
    "street_number": read_int,
    "cost": read_int,
    "birth_date": read_date,
    "start_date": read_date,
    "end_date": read_date,
    "session_date": read_date,
    "on_date": read_date,
    "session_time": read_time,
}
"""The parser for each payload field that represents a non-string value."""


def as_requests(df: DataFrame, verb: str, entity: str) -> DataFrame:
    """Convert flat rows to the request schema. ``seq`` is required; id columns and payload fields are optional."""
    schema = TABLES["requests"]
    if unknown_columns := set(df.columns) - {*schema.names, *PAYLOAD_FIELDS}:
        raise ValueError(f"a request has no place for {sorted(unknown_columns)}")
    columns = {name: F.col(name) for name in df.columns} | {
        "verb": F.lit(verb),
        "entity": F.lit(entity),
    }
    columns["payload"] = F.struct(
        *(columns.get(name, F.lit(None)).alias(name) for name in PAYLOAD_FIELDS)
    )
    return df.select(
        *(
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def typed(name: str) -> Column:
    """Return a top-level column unchanged, or a payload field parsed to its declared type (null if parsing fails)."""
    if name not in PAYLOAD_FIELDS:
        return F.col(name)
    raw_value = F.col(f"payload.{name}")
    return (
        FIELD_PARSERS[name](raw_value) if name in FIELD_PARSERS else raw_value
    ).alias(name)


def parse_requests(db: Database, verb: str, entity: str, *columns: str) -> DataFrame:
    """Return ``seq`` and the typed ``columns`` of the requests that match ``verb`` and ``entity``.

    ``unreadable`` is true if any of those columns has a non-null value that could not be parsed.
    """
    has_parse_error = any_of(
        F.col(f"payload.{name}").isNotNull() & typed(name).isNull()
        for name in columns
        if name in FIELD_PARSERS
    )
    requests = db["requests"].filter(
        (F.col("verb") == verb) & (F.col("entity") == entity)
    )
    return requests.select(
        "seq", *map(typed, columns), has_parse_error.alias("unreadable")
    ).distinct()


def get_row_requests(db: Database, *verbs: str) -> DataFrame:
    """Return the requests that target a row of any entity: ``seq, verb, entity, table_name, row_id, new_id``."""

    def get_entity_id(prefix: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("entity") == name, F.col(f"{prefix}{name}_id"))
                for name in ENTITIES
            )
        )

    requests = db["requests"].filter(
        F.col("verb").isin(*verbs) & F.col("entity").isin(*ENTITIES)
    )
    return requests.select(
        "seq",
        "verb",
        "entity",
        F.concat("entity", F.lit("s")).alias("table_name"),
        get_entity_id("").alias("row_id"),
        get_entity_id("new_").alias("new_id"),
    ).distinct()


def get_report_requests(db: Database) -> DataFrame:
    """Return the conference report requests: ``seq, conference_id``."""
    return parse_requests(db, "report", "conference", "conference_id").drop(
        "unreadable"
    )


def get_presence_requests(db: Database, *columns: str) -> DataFrame:
    """Return the presence requests: ``seq, participant_id, conference_id, on_date`` plus any extra ``columns``."""
    requests = db["requests"].filter(F.col("verb") == "presence")
    return requests.select(
        "seq", "participant_id", "conference_id", typed("on_date"), *columns
    ).distinct()
