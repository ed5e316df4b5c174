"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import Column

from plenaria.functions.dates import age_in_years, seconds_until
from plenaria.functions.parsing import read_date, read_int, read_time
from plenaria.functions.text import is_yes, tidy_spacing, unpadded_length, words

# The malformed inputs are synthetic test data.
TEXT_CASES = {
    read_int: {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "0" * 40 + "1": 1,
        **dict.fromkeys(
            ["2147483648", "", "+", "12.0", "1e3", "7\n", "\t7", "٣", None]
        ),
    },
    read_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29",
                "1900-02-29",
                "0000-01-01",
                "2024-03",
                "2024-3-5",
                "2024-03-05 10:00",
                "",
            ]
        ),
    },
    read_time: {
        " 09:30": "09:30:00",
        "23:59:59": "23:59:59",
        **dict.fromkeys(["24:00", "9:30", "23:59:60", "09:30:00.5", "09:30\n"]),
    },
    is_yes: {
        "S": True,
        "sI": True,
        "SÌ": True,
        "Si ": False,
        "sì": False,
        "yes": False,
        "": False,
        None: None,
    },
    unpadded_length: {" a  ": 2, "🌱": 1, "è": 2, "a\t": 2, "   ": 0},
    tidy_spacing: {"  Èlm   ROW ": "èlm row", "  ": None, "a\t\tb": "a\t\tb"},
    words: {"Don't re-USE use2": ["don", "t", "re", "use", "use"], "42": []},
}


def evaluate(spark, expression: Column, schema: str, rows) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(list(rows), schema)
        .coalesce(1)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions_parse_strictly(spark, function):
    cases = TEXT_CASES[function]
    assert evaluate(spark, function("text"), "text string", zip(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("as_of", "ages"),
    [(date(2023, 2, 28), [22, 0, -1, None]), (date(2023, 3, 1), [23, 0, 0, None])],
)
def test_age_in_years_truncates_toward_zero(spark, as_of, ages):
    birth_dates = [date(2000, 2, 29), date(2023, 12, 31), date(2024, 2, 28), None]
    assert (
        evaluate(spark, age_in_years("born", as_of), "born date", zip(birth_dates))
        == ages
    )


def test_seconds_until_truncates_toward_zero_and_ignores_dst(spark):
    timestamps = [
        datetime(2024, 3, 9, 0, 0, 0, 1),
        datetime(2024, 3, 11, 0, 0, 1, 999_999),
    ]
    rows = [(timestamp, date(2024, 3, 11)) for timestamp in timestamps]
    assert evaluate(
        spark, seconds_until("at", "day"), "at timestamp_ntz, day date", rows
    ) == [2 * 86_400 - 1, -1]
