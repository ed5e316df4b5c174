"""Venue occupancy, availability and near-duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenaria.functions.text import tidy_spacing
from plenaria.operators.edits import find_single_edit_pairs
from plenaria.operators.frames import union_all
from plenaria.operators.intervals import (
    DATE_COLUMNS,
    is_valid_interval,
    compute_occupancy_segments,
)
from plenaria.operators.joins import join_aggregate, tiled_join, compute_grid_size
from plenaria.plans.facts import get_hosted_conferences
from plenaria.sources.database import Source, open_database
from plenaria.sources.requests import parse_requests
from plenaria.sources.scratch import materialize

# Sentinel epoch days outside the date range. They bound the free intervals before and after all of a venue's bookings.
_DISTANT_PAST, _DISTANT_FUTURE = -(2**40), 2**40


def latest_hosted_conference(spark: SparkSession, source: Source) -> DataFrame:
    """Find each venue's latest hosted conference by end date, breaking ties by lowest id.

    Columns: ``venue_id, n_hosted, conference_id, end_date``.
    """
    db = open_database(spark, source)
    recency_key = F.struct(-F.unix_date("end_date"), "conference_id", "end_date")
    hosting_stats = (
        get_hosted_conferences(db)
        .distinct()
        .groupBy("venue_id")
        .agg(
            F.count("*").alias("n_hosted"),
            F.min(F.when(F.col("end_date").isNotNull(), recency_key)).alias("latest"),
        )
    )
    return (
        db["venues"]
        .join(hosting_stats, "venue_id", "left")
        .select(
            "venue_id",
            F.zeroifnull("n_hosted").alias("n_hosted"),
            "latest.conference_id",
            "latest.end_date",
        )
    )


def venue_monthly_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Count booked and double-booked days per venue and month, covering both main and additional venues.

    Columns: ``venue_id, month_start, n_conferences, booked_days, double_booked_days``. Aggregates date segments of
    constant load, so a long booking produces one row per month and bookings with the same dates add no extra rows.
    """
    db = open_database(spark, source)
    hosted = get_hosted_conferences(db)
    bookings = hosted.unionByName(db["conferences"].select(*hosted.columns)).distinct()
    segments = (
        compute_occupancy_segments(bookings, "venue_id")
        .filter("load > 0")
        .join(db["venues"], "venue_id", "left_semi")
    )

    max_month_offset = F.months_between(
        F.trunc(F.date_sub("next_day", 1), "month"), F.trunc("first_day", "month")
    ).cast("int")
    monthly_segments = segments.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), max_month_offset))
    )
    monthly_segments = monthly_segments.withColumn(
        "month_start", F.add_months(F.trunc("first_day", "month"), "offset")
    )
    overlap_days = F.datediff(
        F.least("next_day", F.add_months("month_start", 1)),
        F.greatest("first_day", "month_start"),
    )
    # Count the conferences active on the first day of the month, plus those that start later in the month.
    conference_count = F.when(
        F.col("first_day") <= F.col("month_start"), F.col("load")
    ).otherwise(F.col("arrivals"))
    return monthly_segments.groupBy("venue_id", "month_start").agg(
        F.sum(conference_count).alias("n_conferences"),
        F.sum(overlap_days).alias("booked_days"),
        F.sum(F.when(F.col("load") > 1, overlap_days).otherwise(0)).alias(
            "double_booked_days"
        ),
    )


def earliest_free_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find the earliest free dates at each requested conference's venue, on or after the requested start date.

    Columns: ``seq, free_start, free_end, delay_days``. Requests do not reserve dates themselves. For each venue and
    duration, the distinct requested start days and the free intervals that are long enough are merged into one timeline.
    """
    db = open_database(spark, source)
    requests = materialize(
        parse_requests(db, "insert", "conference", "venue_id", *DATE_COLUMNS)
        .dropna()
        .filter(is_valid_interval())
    )
    slot_keys = ["venue_id", "length", "day"]
    requests = requests.withColumns(
        {
            "length": F.datediff(*reversed(DATE_COLUMNS)) + 1,
            "day": F.unix_date("start_date"),
        }
    )
    requested_slots = requests.select(*slot_keys).distinct()

    candidate_intervals = (
        requested_slots.select("venue_id", "length")
        .distinct()
        .join(_find_free_intervals(db["conferences"]), "venue_id")
    )
    latest_start = F.col("closes") - F.col("length")
    available_slots = (
        candidate_intervals.withColumn("day", latest_start)
        .filter("day >= opens")
        .drop("closes")
    )
    lookahead_window = Window.partitionBy("venue_id", "length").orderBy(F.desc("day"))
    timeline = union_all([requested_slots, available_slots]).withColumn(
        "next_opening", F.min("opens").over(lookahead_window)
    )
    delay = (
        (F.greatest("next_opening", "day") - F.col("day"))
        .cast("int")
        .alias("delay_days")
    )
    delays = timeline.filter(F.col("opens").isNull()).select(*slot_keys, delay)

    return join_aggregate(requests, delays, slot_keys).select(
        "seq",
        F.date_add("start_date", "delay_days").alias("free_start"),
        F.date_add("end_date", "delay_days").alias("free_end"),
        "delay_days",
    )


def near_duplicate_venues(spark: SparkSession, source: Source) -> DataFrame:
    """Find venue pairs whose addresses match, ignoring case and spacing and allowing one edit in the street name.

    Columns: ``venue_a, venue_b, edits, is_exact``. Fuzzy matching runs once per distinct spelling, not per venue.
    """
    venues = open_database(spark, source)["venues"].select(
        "street_number",
        tidy_spacing("city").alias("town"),
        tidy_spacing("street").alias("spelling"),
        F.struct("venue_id", "street", "city").alias("venue"),
    )
    venues = materialize(venues.dropna())
    blocking_keys = ["street_number", "town"]
    spellings = venues.groupBy(*blocking_keys, "spelling").count()
    exact_matches = spellings.filter("count > 1").select(
        *blocking_keys, "spelling", F.col("spelling").alias("other")
    )
    matches = exact_matches.unionByName(
        find_single_edit_pairs(spellings, blocking_keys, "spelling", "other")
    )

    left = materialize(join_aggregate(venues, matches, [*blocking_keys, "spelling"]))
    right = venues.withColumnsRenamed({"spelling": "other", "venue": "twin"})
    join_keys = [*blocking_keys, "other"]
    by_join_key = (
        left.select(*join_keys).union(right.select(*join_keys)).groupBy(*join_keys)
    )
    grid_sizes = by_join_key.agg(compute_grid_size(F.count("*"), spark).alias("tiles"))
    pairs = tiled_join(
        join_aggregate(left, grid_sizes, join_keys),
        join_aggregate(right, grid_sizes, join_keys),
        join_keys,
    )
    is_fuzzy_match = F.col("spelling") != F.col("other")
    return pairs.filter(
        is_fuzzy_match | (F.col("venue.venue_id") < F.col("twin.venue_id"))
    ).select(
        F.least("venue.venue_id", "twin.venue_id").alias("venue_a"),
        F.greatest("venue.venue_id", "twin.venue_id").alias("venue_b"),
        is_fuzzy_match.cast("int").alias("edits"),
        F.expr("venue.street = twin.street AND venue.city = twin.city").alias(
            "is_exact"
        ),
    )


def _find_free_intervals(conferences: DataFrame) -> DataFrame:
    """Return ``venue_id, opens, closes``: each free interval as a half-open range ``[opens, closes)`` of epoch days."""
    segments = compute_occupancy_segments(conferences, "venue_id")
    interval_end = F.coalesce(F.unix_date("next_day"), F.lit(_DISTANT_FUTURE))
    interval_start = F.unix_date("first_day")
    after_bookings = segments.filter("load = 0").select(
        "venue_id", interval_start.alias("opens"), interval_end.alias("closes")
    )
    before_first_booking = segments.groupBy("venue_id").agg(
        F.lit(_DISTANT_PAST).alias("opens"),
        F.unix_date(F.min("first_day")).alias("closes"),
    )
    return after_bookings.unionByName(before_first_booking)
