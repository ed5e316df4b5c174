"""Sketches for set similarity and set membership queries, with a small probability of error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plenaria.operators.bloom import build_bloom_filter, mark_maybe_contained
from plenaria.operators.similarity import find_similar_sets
from plenaria.plans.facts import (
    PRESENCE_KEY,
    join_admissions_to_sessions,
    get_dated_sessions,
    get_visits,
)
from plenaria.sources.database import Source, open_database
from plenaria.sources.requests import get_presence_requests
from plenaria.sources.scratch import scratch_scope
from plenaria.sources.warehouse import open_warehouse, replace

_MIN_AUDIENCE_SIZE = 5
_MIN_SIMILARITY = 0.4


def approx_similar_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of conferences with similar audiences of five or more participants, such as editions of one series.

    Columns: ``conference_a, conference_b, approx_similarity``. A few pairs may be missed, but no pair is returned whose
    shared participants make up less than 40% of the combined audience.
    """
    audiences = get_visits(open_database(spark, source)).toDF("set_id", "member")
    similar_pairs = find_similar_sets(audiences, _MIN_AUDIENCE_SIZE, _MIN_SIMILARITY)
    return similar_pairs.toDF("conference_a", "conference_b", "approx_similarity")


def approx_presence_screen(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all presences to ``presence_screen``, and evaluate presence requests against it alone.

    Columns: ``seq, maybe_present``. There are no false negatives, and the false positive rate is under 1%.
    """
    db = open_database(spark, source)
    warehouse = open_warehouse(spark, output, "presence_screen")
    with scratch_scope(spark):
        bloom_filter = build_bloom_filter(
            join_admissions_to_sessions(db, get_dated_sessions(db)).select(
                *PRESENCE_KEY
            )
        )
        warehouse.commit([replace("presence_screen", bloom_filter)])
    stored_filter = warehouse.read("presence_screen")
    results = mark_maybe_contained(
        get_presence_requests(db), PRESENCE_KEY, stored_filter, "maybe_present"
    )
    return results.select("seq", "maybe_present")
