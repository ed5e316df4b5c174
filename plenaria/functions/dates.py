"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_in_years(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in years on ``as_of``, truncated toward zero. In non-leap years, 29 February counts as 1 March."""
    return ((_date_to_int(F.lit(as_of)) - _date_to_int(birth_date)) / 10_000).cast(
        "int"
    )


def seconds_until(timestamp_col: str, date_col: str) -> Column:
    """Return the seconds from a UTC timestamp to the start of the day in ``date_col``, truncated toward zero."""
    interval = F.col(date_col).cast("timestamp_ntz") - F.col(timestamp_col)
    return F.call_function("div", interval, F.expr("INTERVAL 1 SECOND"))


def _date_to_int(date_col: Column | str) -> Column:
    """Encode a date as the integer ``yyyyMMdd``, so that a difference of 10,000 is exactly one year."""
    return (
        F.year(date_col).cast("long") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )
