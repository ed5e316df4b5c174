"""Combinators for boolean conditions. Null conditions are treated as false."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null coerced to false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. The result is never null."""
    return is_true(reduce(operator.or_, conditions, F.lit(False)))


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
