"""Run audits concurrently as a data quality gate for downstream writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.constraints import row_violation_conditions
from plenaria.operators.frames import run_concurrently, union_all
from plenaria.operators.intervals import find_overlapping_intervals
from plenaria.operators.joins import join_aggregate
from plenaria.operators.references import row_ref_columns
from plenaria.plans.integrity.keys import check_foreign_keys
from plenaria.plans.rules import audits
from plenaria.schema import AS_OF, RELATIONS, CONSTRAINED_TABLES, Relation
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, replace

Rule = Callable[[Database, date], DataFrame]
"""A rule takes the database and the as-of date, and returns one row per violation."""


class RulesBroken(RuntimeError):
    """Raised when a strict run finds violations. ``violations`` maps rule names to violation counts."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "broken rules: "
            + ", ".join(f"{name} ({count})" for name, count in violations.items())
        )
        self.violations = dict(violations)


def _make_violation_rule(violation_type: str) -> Rule:
    def rule(db: Database, as_of: date) -> DataFrame:
        violations = (
            db[table]
            .filter(row_violation_conditions(table, as_of)[violation_type])
            .select(*row_ref_columns(table))
            for table in CONSTRAINED_TABLES
        )
        return union_all(violations).distinct()

    return rule


def _find_duplicate_key_rows(db: Database, _: date) -> DataFrame:
    def find_duplicates(name: str, relation: Relation) -> DataFrame:
        keyed_rows = db[name].select(*row_ref_columns(relation.table), *relation.key)
        id_ranges = keyed_rows.groupBy(*relation.key).agg(
            F.min("row_id").alias("first"), F.max("row_id").alias("last")
        )
        duplicates = join_aggregate(
            keyed_rows, id_ranges.filter("first < last"), relation.key
        ).filter("row_id > first")
        return duplicates.select("table_name", "row_id")

    return union_all(
        find_duplicates(name, relation)
        for name, relation in RELATIONS.items()
        if relation.key
    ).distinct()


BUILT_IN_RULES: Mapping[str, Rule] = {
    "required": _make_violation_rule("missing"),
    "width": _make_violation_rule("too_long"),
    "check": _make_violation_rule("check"),
    "reference": lambda db, _: check_foreign_keys(db.spark, db)
    .select("table_name", "row_id")
    .distinct(),
    "key": _find_duplicate_key_rows,
    "venue_overlap": lambda db, _: find_overlapping_intervals(
        db["conferences"], "venue_id"
    ),
    "over_budget": lambda db, _: audits.funders_over_budget(db.spark, db),
    "no_admission": lambda db, _: audits.participants_without_admission(db.spark, db),
    "large_team": lambda db, _: audits.find_oversized_teams(db).join(
        db["conferences"], "conference_id", "left_semi"
    ),
    "opening_day": lambda db, _: audits.opening_day_session_conflicts(db.spark, db),
}


def assert_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Sequence[str] | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
    custom_rules: Mapping[str, Rule] | None = None,
) -> DataFrame:
    """Count the violations of every integrity and business rule, and optionally fail if there are any.

    Columns: ``rule_name, n_violations, passed``. ``custom_rules`` run alongside the built-in rules, and ``rules`` selects
    from both by name. The counts are written to ``rule_report`` if ``output`` is given. With ``strict``, any violation
    raises :class:`RulesBroken` before anything is written.
    """
    db = open_database(spark, source)
    available_rules = {**BUILT_IN_RULES, **(custom_rules or {})}
    selected_names = list(dict.fromkeys(rules or available_rules))
    if unknown_names := [
        name for name in selected_names if name not in available_rules
    ]:
        raise ValueError(
            f"unknown rules {unknown_names}; choose from {list(available_rules)}"
        )

    def count_violations(name: str) -> DataFrame:
        violations = available_rules[name](db, as_of)
        return materialize(
            violations.agg(
                F.lit(name).alias("rule_name"), F.count("*").alias("n_violations")
            )
        )

    counts = union_all(
        run_concurrently(
            spark, [partial(count_violations, name) for name in selected_names]
        )
    )
    report = counts.withColumn("passed", F.col("n_violations") == 0)
    if strict and (failed_rules := counts.filter("n_violations > 0").collect()):
        raise RulesBroken(dict(failed_rules))
    if output is None:
        return report
    warehouse = Warehouse(spark, output)
    warehouse.commit([replace("rule_report", report)])
    return warehouse.read("rule_report")
