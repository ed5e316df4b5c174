"""Row-level constraint checks. Each table is scanned once, and only invalid rows are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import all_matching_labels, any_of
from plenaria.functions.text import unpadded_length
from plenaria.operators.constraints import fails_check, missing_value_conditions, widths
from plenaria.operators.frames import union_all
from plenaria.operators.references import row_ref_columns
from plenaria.schema import AS_OF, CHECKS, CONSTRAINED_TABLES, id_column
from plenaria.sources.database import Database, Source, open_database

VALUE_RULES = (
    "street_length",
    "street_number_positive",
    "street_number_range",
    "cost_non_negative",
    "birth_date",
    "committee_type",
)


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """List every missing value in a required column.

    Columns: ``table_name, row_id, column_name``.
    """
    db = open_database(spark, source)
    return union_all(
        _find_violations(db, table, missing_value_conditions(table), "column_name")
        for table in CONSTRAINED_TABLES
    ).distinct()


def check_varchar_length(spark: SparkSession, source: Source) -> DataFrame:
    """List every string that exceeds its declared maximum length, ignoring trailing spaces.

    Columns: ``table_name, row_id, column_name, n_chars, max_chars``.
    """
    db = open_database(spark, source)
    return union_all(
        _find_overlong_values(db, table, max_lengths)
        for table in CONSTRAINED_TABLES
        if (max_lengths := widths(table))
    ).distinct()


def check_value_rules(
    spark: SparkSession,
    source: Source,
    rules: Sequence[str] = VALUE_RULES,
    as_of: date = AS_OF,
) -> DataFrame:
    """List the rows that violate the check constraints on venues, conferences, coordinators and committees.

    Columns: ``table_name, row_id, rule_name``. Null values pass every check.
    """
    db = open_database(spark, source)
    checks_by_table: dict[str, dict[str, Column]] = {}
    for rule in rules:
        checks_by_table.setdefault(CHECKS[rule].table, {})[rule] = fails_check(
            rule, as_of
        )
    return union_all(
        _find_violations(db, table, checks, "rule_name")
        for table, checks in checks_by_table.items()
    )


def check_street_length(spark: SparkSession, source: Source) -> DataFrame:
    """List ``venue_id, street`` where the street exceeds 30 characters, including trailing spaces."""
    return _find_invalid_values(spark, source, "street_length")


def check_street_number_positive(spark: SparkSession, source: Source) -> DataFrame:
    """List ``venue_id, street_number`` where the number is 0 or less."""
    return _find_invalid_values(spark, source, "street_number_positive")


def check_street_number_range(spark: SparkSession, source: Source) -> DataFrame:
    """List ``venue_id, street_number`` where the number is outside the range 1 to 999."""
    return _find_invalid_values(spark, source, "street_number_range")


def check_cost_non_negative(spark: SparkSession, source: Source) -> DataFrame:
    """List ``conference_id, cost`` where the cost is negative."""
    return _find_invalid_values(spark, source, "cost_non_negative")


def check_birth_date(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """List ``coordinator_id, birth_date`` where the birth date is after ``as_of``."""
    return _find_invalid_values(spark, source, "birth_date", as_of)


def check_committee_type(spark: SparkSession, source: Source) -> DataFrame:
    """List ``committee_id, committee_type`` where the type is not exactly ``sc`` or ``lo``."""
    return _find_invalid_values(spark, source, "committee_type")


def _find_invalid_values(
    spark: SparkSession, source: Source, rule: str, as_of: date = AS_OF
) -> DataFrame:
    check = CHECKS[rule]
    df = open_database(spark, source)[check.table]
    return df.filter(fails_check(rule, as_of)).select(
        id_column(check.table), check.column
    )


def _find_violations(
    db: Database, table: str, conditions: Mapping[str, Column], label_column: str
) -> DataFrame:
    invalid_rows = db[table].filter(any_of(conditions.values()))
    return invalid_rows.select(
        *row_ref_columns(table),
        F.explode(all_matching_labels(conditions)).alias(label_column),
    )


def _find_overlong_values(
    db: Database, table: str, max_lengths: Mapping[str, Column]
) -> DataFrame:
    length_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            unpadded_length(column).alias("n_chars"),
            limit.alias("max_chars"),
        )
        for column, limit in max_lengths.items()
    ]
    invalid_rows = db[table].filter(
        any_of(unpadded_length(column) > limit for column, limit in max_lengths.items())
    )
    return invalid_rows.select(
        *row_ref_columns(table), F.inline(F.array(*length_structs))
    ).filter("n_chars > max_chars")
