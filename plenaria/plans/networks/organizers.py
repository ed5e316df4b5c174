"""Analyze the organizer collaboration graph, which includes only stored organizers and conferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.centrality import membership_rank
from plenaria.operators.components import with_component
from plenaria.operators.joins import join_aggregate
from plenaria.plans.facts import get_valid_team_members
from plenaria.sources.database import Source, open_database
from plenaria.sources.scratch import materialize

_DAMPING_FACTOR = 0.85


def organizer_circles(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components (circles) of organizers linked by shared conferences.

    Columns: ``organizer_id, circle_id, n_organizers, n_conferences``. ``circle_id`` is the component's lowest id.
    """
    db = open_database(spark, source)
    team_members = materialize(get_valid_team_members(db))
    # A team never spans components, so assigning each conference to one of its organizers counts it exactly once.
    representatives = team_members.groupBy("conference_id").agg(
        F.min("organizer_id").alias("organizer_id")
    )
    conference_counts = representatives.groupBy("organizer_id").count()
    organizers = db["organizers"].select("organizer_id")
    components = with_component(
        organizers, "organizer_id", team_members, ["conference_id"], "circle_id"
    )
    circle_stats = components.join(conference_counts, "organizer_id", "left").groupBy(
        "circle_id"
    )
    circle_stats = circle_stats.agg(
        F.count("*").alias("n_organizers"),
        F.zeroifnull(F.sum("count")).alias("n_conferences"),
    )
    return join_aggregate(components, circle_stats, "circle_id").select(
        "organizer_id", *circle_stats.columns
    )


def organizer_influence(
    spark: SparkSession, source: Source, tolerance: float = 0.001
) -> DataFrame:
    """Compute a centrality score, accurate to within ``tolerance``, for each organizer with a conference.

    Columns: ``organizer_id, n_conferences, score``. Scores average 1, and an organizer with no collaborators scores 1.
    """
    team_members = get_valid_team_members(open_database(spark, source)).select(
        "organizer_id", "conference_id"
    )
    scores = membership_rank(
        team_members.toDF("member", "group"), _DAMPING_FACTOR, tolerance
    )
    return scores.toDF("organizer_id", "n_conferences", "score")
