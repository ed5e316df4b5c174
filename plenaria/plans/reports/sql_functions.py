"""Expose the reports as Spark SQL functions.

Each function only filters a pre-aggregated view. Spark inlines the body, rewrites per-row calls
into a single join, and pushes constant arguments down to the scans.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plenaria.functions.messages import NOT_REGISTERED_TEMPLATE, REGISTERED_TEMPLATE
from plenaria.operators.joins import join_aggregate
from plenaria.plans.facts import get_presences
from plenaria.plans.reports import ages, figures
from plenaria.schema import AS_OF
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.requests import get_report_requests

_SCALAR_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(asked BIGINT) RETURNS BIGINT
RETURN coalesce((SELECT max({column}) FROM plenaria_{name} WHERE conference_id = asked), 0)
"""

_TABLE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(asked BIGINT) RETURNS TABLE
RETURN SELECT {columns} FROM plenaria_{name} WHERE {key} = asked
"""

_PRESENCE_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION presence(participant BIGINT, conference BIGINT, asked_day DATE) RETURNS TABLE
RETURN SELECT
    is_present,
    CASE WHEN participant IS NOT NULL AND conference IS NOT NULL AND asked_day IS NOT NULL
         THEN format_string(if(is_present, '{REGISTERED_TEMPLATE}', '{NOT_REGISTERED_TEMPLATE}'), participant, conference, string(asked_day))
    END AS message
FROM (
    SELECT count(*) > 0 AS is_present
    FROM plenaria_presence
    WHERE participant_id = participant AND conference_id = conference AND on_date = asked_day
)
"""

_SCALAR_CALLS_SQL = """
SELECT conference_id,
       total_cost(conference_id) AS total_cost,
       attendance(conference_id) AS n_participants,
       flagged_admissions(conference_id) AS n_flagged
FROM {asked}
"""

_TABLE_CALLS_SQL = """
SELECT asked.conference_id, chair.coordinator_id, chair.last_name, chair.n_sessions, age.mean_age
FROM {asked} AS asked
JOIN LATERAL busiest_coordinator(asked.conference_id) AS chair
LEFT JOIN LATERAL mean_age(asked.conference_id) AS age
"""


def register_scalar_functions(spark: SparkSession, source: Source) -> None:
    """Register ``total_cost(id)``, ``attendance(id)`` and ``flagged_admissions(id)``. Each returns 0 for an unknown id."""
    db = open_database(spark, source)
    for name, build_report, column in (
        ("total_cost", figures.conference_total_cost, "total_cost"),
        ("attendance", figures.conference_attendance, "n_participants"),
        ("flagged_admissions", figures.flagged_admission_count, "n_flagged"),
    ):
        build_report(spark, db).createOrReplaceTempView(f"plenaria_{name}")
        spark.sql(_SCALAR_FUNCTION_SQL.format(name=name, column=column))


def register_table_functions(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> None:
    """Register ``busiest_coordinator(id)``, ``mean_age(id)``, ``committee_size(id)`` and ``presence(participant, id, day)``.

    The first three return no rows when there is no match. ``presence`` always returns one row.
    """
    db = open_database(spark, source)
    for name, report in (
        (
            "busiest_coordinator",
            figures.most_active_coordinator(spark, db).filter(
                "coordinator_id IS NOT NULL"
            ),
        ),
        ("mean_age", ages.mean_age_all_conferences(spark, db, as_of)),
        ("committee_size", figures.organizers_per_committee(spark, db)),
    ):
        key, *columns = report.columns
        report.createOrReplaceTempView(f"plenaria_{name}")
        spark.sql(
            _TABLE_FUNCTION_SQL.format(name=name, key=key, columns=", ".join(columns))
        )
    get_presences(db).createOrReplaceTempView("plenaria_presence")
    spark.sql(_PRESENCE_FUNCTION_SQL)


def sql_scalar_functions(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the scalar SQL functions for each report request.

    Columns: ``seq, conference_id, total_cost, n_participants, n_flagged``.
    """
    db = open_database(spark, source)
    register_scalar_functions(spark, db)
    return _answer_requests(db, _SCALAR_CALLS_SQL, "left").fillna(
        0, ["total_cost", "n_participants", "n_flagged"]
    )


def sql_table_functions(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Evaluate the SQL table functions for each report request whose conference has a coordinator.

    Columns: ``seq, conference_id, coordinator_id, last_name, n_sessions, mean_age``.
    """
    db = open_database(spark, source)
    register_table_functions(spark, db, as_of)
    return _answer_requests(db, _TABLE_CALLS_SQL, "inner")


def _answer_requests(db: Database, query: str, how: str) -> DataFrame:
    """Run ``query`` on the distinct requested conferences, so a hot key doesn't skew its joins, then join back to the requests."""
    requests = get_report_requests(db)
    results = db.spark.sql(query, asked=requests.select("conference_id").distinct())
    return join_aggregate(requests, results, "conference_id", how).select(
        "seq", *results.columns
    )
