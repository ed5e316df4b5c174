"""Column expressions for string length, normalization and flag parsing."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted Italian spellings of "yes" in flag columns, in lowercase.
YES_VALUES = ("s", "si", "sì")

# Precomputing all case variants makes the check a set lookup and avoids a case conversion for each admission row.
_YES_CASE_VARIANTS = [
    "".join(letters)
    for word in YES_VALUES
    for letters in product(*zip(word, word.upper()))
]


def is_yes(flag: str) -> Column:
    """Return whether ``flag`` is a "yes" value, ignoring case and without trimming. Null input returns null."""
    return F.col(flag).isin(_YES_CASE_VARIANTS)


def unpadded_length(text: Column | str) -> Column:
    """Return the length excluding trailing spaces, which do not count toward a column's declared width."""
    return F.length(F.rtrim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ``text``, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def tidy_spacing(text: Column | str) -> Column:
    """Apply :func:`normalize_text` and collapse consecutive spaces into one."""
    return F.regexp_replace(normalize_text(text), " {2,}", " ")


def words(text: Column | str) -> Column:
    """Lowercase ``text`` and tokenize it into sequences of the letters a to z."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def columns_to_json(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, omitting nulls and writing timestamps to microsecond precision."""
    return F.to_json(
        F.expr(f"struct({', '.join(columns)})"),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
