"""Strict parsers for numbers, dates and times in string columns.

Each parser trims leading and trailing spaces and returns null for invalid input. Values are validated with a regex
before casting, because Spark's casts also accept forms such as ``2024-03`` or a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def read_int(text: Column | str) -> Column:
    """Parse a 32-bit integer written as an optional sign followed by ASCII digits."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("int"))


def read_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date in year 1 or later."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DATE_PATTERN), trimmed.try_cast("date"))


def read_time(text: Column | str) -> Column:
    """Parse ``HH:mm`` or ``HH:mm:ss`` into an ``HH:mm:ss`` string, so that values sort chronologically."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_TIME_PATTERN), F.rpad(trimmed, 8, ":00"))
