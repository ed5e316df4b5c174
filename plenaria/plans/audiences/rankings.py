"""Top keynote speakers per year and top institutions per conference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.text import is_yes, normalize_text
from plenaria.operators.groups import top_k_per_group
from plenaria.operators.joins import join_aggregate
from plenaria.operators.spreading import repartition_by_size
from plenaria.plans.facts import evaluate_first_admissions, get_visits
from plenaria.sources.database import Source, open_database
from plenaria.sources.scratch import materialize


def top_keynote_speakers(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Rank each year's speakers by number of keynotes, breaking ties by audience size and then by id.

    Columns: ``session_year, place, participant_id, last_name, n_keynotes, audience``. The keynote flag is taken from
    the earliest admission for each session and participant.
    """
    db = open_database(spark, source)
    admissions = evaluate_first_admissions(db, keynote=is_yes("keynote_flag"))
    session_years = (
        db["sessions"]
        .select("session_id", F.year("session_date").alias("session_year"))
        .dropna()
    )
    session_stats = admissions.groupBy("session_id").agg(
        (F.count("*") - 1).alias("listeners"), F.bool_or("keynote").alias("any")
    )
    keynotes = join_aggregate(
        admissions.filter("keynote"),
        session_stats.filter("any").join(session_years, "session_id"),
        "session_id",
    )
    speakers = (
        keynotes.groupBy("session_year", "participant_id")
        .agg(F.count("*").alias("n_keynotes"), F.sum("listeners").alias("audience"))
        .join(
            db["participants"].select("participant_id", "last_name"), "participant_id"
        )
    )
    order_by = [F.desc("n_keynotes"), F.desc("audience"), "participant_id"]
    return top_k_per_group(speakers, ["session_year"], order_by, places).select(
        "session_year", "place", "participant_id", "last_name", "n_keynotes", "audience"
    )


def top_institutions_per_conference(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Rank each conference's institutions by participant count, ignoring case and leading or trailing spaces.

    Columns: ``conference_id, place, institution, n_participants, share``. ``share`` is relative to the conference's
    participants who have an institution.
    """
    db = open_database(spark, source)
    affiliations = (
        db["participants"]
        .select("participant_id", normalize_text("institution").alias("institution"))
        .dropna()
    )
    affiliated_visits = materialize(
        get_visits(db).join(affiliations, "participant_id").drop("participant_id")
    )
    affiliated_visits = repartition_by_size(affiliated_visits, "conference_id")
    counts = affiliated_visits.groupBy("conference_id", "institution").agg(
        F.count("*").alias("n_participants")
    )
    totals = counts.groupBy("conference_id").agg(F.sum("n_participants").alias("total"))
    top_institutions = top_k_per_group(
        counts, ["conference_id"], [F.desc("n_participants"), "institution"], places
    )
    share = (F.col("n_participants") / F.col("total")).alias("share")
    with_totals = top_institutions.join(totals, "conference_id")
    return with_totals.select(
        "conference_id", "place", "institution", "n_participants", share
    )
