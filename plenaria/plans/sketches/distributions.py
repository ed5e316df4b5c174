"""Approximate distributions of the admission feed: booking lead times and most frequent institutions."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.dates import seconds_until
from plenaria.functions.text import normalize_text
from plenaria.sources.database import Source, open_database

_PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# With this many counters, the error in a count is at most 0.025% of the total row count.
_MAX_ITEMS_TRACKED = 10_000


def approx_lead_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of booking lead time per session month.

    Columns: ``month_start, pct, n_admissions, lead_seconds``. The count is exact, and each percentile is an observed
    value. Lead time is the number of seconds from a booking to midnight at the start of its session date.
    """
    db = open_database(spark, source)
    admissions = db.once("admissions", "session_id", "admitted_at").dropna()
    dated_admissions = admissions.join(
        db["sessions"].select("session_id", "session_date").dropna(), "session_id"
    )
    lead_seconds = seconds_until("admitted_at", "session_date")
    monthly_stats = dated_admissions.groupBy(
        F.trunc("session_date", "month").alias("month_start")
    ).agg(
        F.lit(list(_PERCENTILES)).alias("pct"),
        F.count("*").alias("n_admissions"),
        F.percentile_approx(
            lead_seconds, [pct / 100 for pct in _PERCENTILES], _RANK_ACCURACY
        ).alias("lead_seconds"),
    )
    exploded = monthly_stats.select(
        "month_start", "n_admissions", F.inline(F.arrays_zip("pct", "lead_seconds"))
    )
    return exploded.select("month_start", "pct", "n_admissions", "lead_seconds")


def approx_frequent_institutions(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find every institution that accounts for at least ``min_share`` of admissions, using a frequent-items sketch.

    Columns: ``institution, approx_admissions``. The threshold is 10% lower than ``min_share`` so that underestimates
    cause no false negatives. Institutions just below ``min_share`` may therefore be included too.
    """
    db = open_database(spark, source)
    threshold = 0.9 * min_share
    affiliations = (
        db["participants"]
        .select("participant_id", normalize_text("institution").alias("institution"))
        .dropna()
    )
    admissions = db.once("admissions", "participant_id").join(
        affiliations, "participant_id"
    )
    k = ceil(1 / threshold)
    top_k = F.call_function(
        "approx_top_k",
        F.col("institution"),
        F.lit(k),
        F.lit(max(_MAX_ITEMS_TRACKED, 40 * k)),
    )
    candidates = admissions.agg(
        F.count("*").alias("total"), top_k.alias("leaders")
    ).select("total", F.inline("leaders"))
    frequent_items = candidates.filter(F.col("count") >= threshold * F.col("total"))
    return frequent_items.select(
        F.col("item").alias("institution"), F.col("count").alias("approx_admissions")
    )
