"""Typed views of the follow-ups, whose fields arrive as an array of name/value string pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import any_of
from plenaria.sources.requests import FIELD_PARSERS


def with_typed_fields(follow_ups: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Replace ``fields`` with one typed column for each of ``field_names``. Omitted fields become null.

    Also adds two flags. ``malformed`` is true if any field is null, unnamed, duplicated or not in ``field_names``.
    ``unreadable`` is true if any value could not be parsed as its declared type.
    """
    raw_values = {
        name: F.expr(f"get(filter(fields, field -> field.name = '{name}'), 0).value")
        for name in field_names
    }
    parsed_values = {
        name: FIELD_PARSERS[name](raw) if name in FIELD_PARSERS else raw
        for name, raw in raw_values.items()
    }
    known_names = F.array_intersect(
        "fields.name", F.lit(list(field_names)).cast("array<string>")
    )
    error_flags = {
        "malformed": any_of([F.array_size(known_names) < F.array_size("fields")]),
        "unreadable": any_of(
            raw_values[name].isNotNull() & parsed_values[name].isNull()
            for name in field_names
            if name in FIELD_PARSERS
        ),
    }
    return follow_ups.withColumns(parsed_values | error_flags).drop("fields")
