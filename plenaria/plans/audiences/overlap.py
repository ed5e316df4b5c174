"""Audience overlap between conferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plenaria.operators.similarity import find_overlapping_sets
from plenaria.plans.facts import get_visits
from plenaria.sources.database import Source, open_database


def shared_audience_pairs(
    spark: SparkSession, source: Source, min_shared: int = 5
) -> DataFrame:
    """Find all conference pairs sharing at least ``min_shared`` participants, so that they can be scheduled apart.

    Columns: ``conference_a, conference_b, n_shared, similarity`` (Jaccard similarity of the audiences). Results are exact.
    """
    audiences = get_visits(open_database(spark, source)).toDF("set_id", "member")
    return find_overlapping_sets(audiences, min_shared).toDF(
        "conference_a", "conference_b", "n_shared", "similarity"
    )
