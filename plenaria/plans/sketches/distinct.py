"""Approximate distinct participant counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, first_matching_label
from plenaria.plans.facts import join_admissions_to_sessions, get_conference_sessions
from plenaria.sources.database import Source, open_database
from plenaria.sources.warehouse import open_warehouse, replace

# 2^13 registers give a standard error of 1.2% in at most 8 kB. Low-cardinality sketches are far smaller, and exact.
_HLL_PRECISION = 13


def approx_conference_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct participants per conference, shuffling sketches instead of participant ids.

    Columns: ``conference_id, approx_participants``. The estimate is 0 if and only if nobody is admitted.
    """
    db = open_database(spark, source)
    by_conference = join_admissions_to_sessions(db, db["sessions"]).groupBy(
        "conference_id"
    )
    estimates = by_conference.agg(
        F.hll_sketch_estimate(_audience_sketch()).alias("approx_participants")
    )
    return (
        db["conferences"]
        .select("conference_id")
        .join(estimates, "conference_id", "left")
        .fillna(0)
    )


def approx_funder_reach(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an audience sketch per funder and year to ``funder_audiences``, and estimate reach from the sketches alone.

    Returns the same columns as :func:`estimate_reach_from_sketches`.
    """
    db = open_database(spark, source)
    sessions = get_conference_sessions(
        db, "funder", F.year("start_date").alias("start_year")
    )
    by_funder_year = join_admissions_to_sessions(
        db, sessions.filter(all_not_null("funder", "start_year"))
    ).groupBy("funder", "start_year")
    warehouse = open_warehouse(spark, output, "funder_audiences")
    warehouse.commit(
        [
            replace(
                "funder_audiences",
                by_funder_year.agg(_audience_sketch().alias("sketch")),
            )
        ]
    )
    return estimate_reach_from_sketches(warehouse.read("funder_audiences"))


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate reach by merging any subset of the stored sketches. A participant in several sketches counts once.

    Columns: ``grain, funder, start_year, approx_reach``. The grain is ``funder_year``, ``funder`` or ``year``.
    """
    group_keys = ["funder", "start_year"]
    reach = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_reach")
    grain = first_matching_label(
        {"year": F.col("funder").isNull(), "funder": F.col("start_year").isNull()},
        "funder_year",
    )
    return (
        sketches.groupingSets([group_keys, ["funder"], ["start_year"]], *group_keys)
        .agg(reach)
        .select(grain.alias("grain"), "*")
    )


def _audience_sketch() -> Column:
    return F.hll_sketch_agg("participant_id", _HLL_PRECISION)
