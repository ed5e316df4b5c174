"""Next-conference recommendations for regular participants.

For each conference, the model counts its successors: the next and the latest conference of each of its visitors. A
candidate's score is the highest share of visitors it drew from any conference that the participant attended. All
successors are considered, but visits are never joined to all of them: each visit gets a list of the top candidates
still open to that participant. Only participants whose results could be affected by that truncation are retried with
longer lists.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.folding import fold_groups
from plenaria.operators.frames import union_all
from plenaria.operators.groups import top_k_per_group
from plenaria.operators.joins import join_aggregate
from plenaria.operators.running import (
    count_before,
    id_bucket_levels,
    max_before,
    with_blockwise_running_aggregates,
    with_running_aggregates,
)
from plenaria.operators.spreading import repartition_by_size
from plenaria.plans.facts import (
    join_admissions_to_sessions,
    repartition_by_participant,
    get_conference_sessions,
)
from plenaria.session import get_max_group_rows
from plenaria.sources.database import Source, open_database
from plenaria.sources.scratch import materialize

_MIN_VISITS = 3
# Overall popularity is a weak signal for an individual, so it is only a fallback when there are too few successors.
_POPULARITY_WEIGHT = 0.01
_EXTRA_CANDIDATES = 3
_DEPTH_RATIO = 16
_CANDIDATE_LIST_SCHEMA = "participant_id long, visited long, ids array<long>, scores array<double>, cut boolean"


def recommend_conferences(
    spark: SparkSession, source: Source, places: int = 5, hide_last: bool = True
) -> DataFrame:
    """Recommend unvisited conferences to every participant with at least three visits.

    Columns: ``participant_id, place, conference_id, score``. With ``hide_last``, the latest visit of each of these
    participants is held out from training, so that the recommendations can be evaluated against it.
    """
    db = open_database(spark, source)
    admissions = repartition_by_participant(
        db, join_admissions_to_sessions(db, get_conference_sessions(db))
    )
    visits = admissions.groupBy("participant_id", "conference_id").agg(
        F.min("seq").alias("seq")
    )
    visit_stats = visits.groupBy("participant_id").agg(
        F.count("*").alias("n_visits"), F.max("seq").alias("last")
    )
    visits = join_aggregate(visits, visit_stats, "participant_id").withColumn(
        "regular", F.col("n_visits") >= _MIN_VISITS
    )
    train_visits = materialize(
        (visits.filter("NOT regular OR seq < last") if hide_last else visits).drop(
            "last"
        )
    )
    return _generate_recommendations(train_visits, places)


def _generate_recommendations(train_visits: DataFrame, top_k: int) -> DataFrame:
    conferences = materialize(_rank_by_popularity(train_visits))
    successors = materialize(_score_successors(train_visits, conferences))
    target_visits = train_visits.filter("regular")
    participants = target_visits.groupBy("participant_id").agg(
        F.max("seq").alias("last_booked")
    )
    seed_visits = join_aggregate(
        target_visits, participants, "participant_id"
    ).withColumnRenamed("conference_id", "visited")
    finalized, depth = [], top_k + _EXTRA_CANDIDATES
    while True:
        candidate_lists = [
            _build_successor_candidates(seed_visits, successors, conferences, depth),
            _build_popular_candidates(participants, conferences, depth),
        ]
        top_candidates = materialize(
            _select_top_candidates(
                repartition_by_size(
                    union_all(candidate_lists), "participant_id", like=target_visits
                ),
                top_k,
            )
        )
        recommendations = top_candidates.select(
            "participant_id", "place", "conference_id", "score"
        )
        if top_candidates.filter("cut").isEmpty():
            return union_all([*finalized, recommendations])
        participants = materialize(
            top_candidates.filter("cut").select("participant_id").distinct()
        )
        finalized.append(
            recommendations.join(participants, "participant_id", "left_anti")
        )
        target_visits = seed_visits = materialize(
            seed_visits.join(participants, "participant_id", "left_semi")
        )
        successors = successors.join(seed_visits, "visited", "left_semi")
        depth = depth * _DEPTH_RATIO


def _build_successor_candidates(
    seed_visits: DataFrame, successors: DataFrame, conferences: DataFrame, depth: int
) -> DataFrame:
    """Return the ``ids`` and ``scores`` of each visit's top ``depth`` successors, with ``cut`` set if truncated.

    A conference with no bookings since the participant's latest one has probably ended, so each conference's successors
    and visitors are scanned in reverse chronological order. To handle skew, the visitors of a large conference are
    salted into buckets (``tile``) that are scanned independently.
    """
    spark = seed_visits.sparkSession
    # Successors are replicated to every bucket, so cap the number of buckets at the number of cores.
    max_buckets = F.lit(spark.sparkContext.defaultParallelism)
    n_buckets = F.least(
        F.ceil(F.col("visitors") / get_max_group_rows(spark)), max_buckets
    ).alias("tiles")
    skewed_keys = materialize(
        conferences.select(F.col("conference_id").alias("visited"), n_buckets).filter(
            "tiles > 1"
        )
    )
    seed_visits, successors = (
        df.join(skewed_keys, "visited", "left").fillna(1, "tiles")
        for df in (seed_visits, successors)
    )
    salt_expr = "pmod(xxhash64(participant_id), tiles) AS tile"
    replicate_expr = "explode(sequence(0, tiles - 1)) AS tile"
    events = [
        successors.selectExpr(
            "visited", replicate_expr, "last_seq AS moment", "conference_id", "score"
        ),
        seed_visits.selectExpr(
            "visited", salt_expr, "last_booked AS moment", "participant_id"
        ),
    ]
    order_by = [F.desc("moment"), "participant_id"]
    return fold_groups(
        union_all(events),
        ["visited", "tile"],
        order_by,
        partial(_scan_top_successors, depth),
        _CANDIDATE_LIST_SCHEMA,
    )


def _scan_top_successors(depth: int, events: Iterator[tuple]) -> Iterator[tuple]:
    top_successors, candidate_list = [], None
    for event in events:
        if event.participant_id is None:
            insort(top_successors, (-event.score, event.conference_id))
            del top_successors[depth + 1 :]
            candidate_list = None
            continue
        if candidate_list is None:
            selected = top_successors[:depth]
            candidate_list = (
                [conference_id for _, conference_id in selected],
                [-neg_score for neg_score, _ in selected],
                len(top_successors) > depth,
            )
        yield event.participant_id, event.visited, *candidate_list


def _build_popular_candidates(
    participants: DataFrame, conferences: DataFrame, depth: int
) -> DataFrame:
    """Return a fallback candidate list of the most visited conferences for each participant."""
    candidate = F.struct(
        "rank", "conference_id", (F.col("share") * _POPULARITY_WEIGHT).alias("score")
    )
    most_popular = conferences.filter(F.col("rank") <= depth).agg(
        F.sort_array(F.collect_list(candidate)).alias("leaders")
    )
    candidate_list = most_popular.select(
        F.slice("leaders.conference_id", 1, depth).alias("ids"),
        F.slice("leaders.score", 1, depth).alias("scores"),
        (F.size("leaders") > depth).alias("cut"),
    )
    return participants.select("participant_id").crossJoin(F.broadcast(candidate_list))


def _select_top_candidates(candidate_lists: DataFrame, top_k: int) -> DataFrame:
    """Return each participant's ``top_k`` highest-scoring candidates, excluding conferences they already visited.

    A row flagged ``cut`` is a sentinel for the entries truncated from a list, and ranks just after that list's last
    entry. A participant's results are therefore final if they contain no sentinel.
    """
    size, position = F.size("ids"), F.col("position")
    # Position 0 is the visited conference. Its infinite score overrides its other scores and is then filtered out.
    exploded = candidate_lists.withColumn(
        "position", F.explode(F.sequence(F.lit(0), size + F.col("cut").cast("int")))
    )
    index = F.least(position, size) - 1
    candidates = exploded.select(
        "participant_id",
        F.coalesce(F.get("ids", index), "visited").alias("conference_id"),
        F.coalesce(F.get("scores", index), F.lit(math.inf)).alias("score"),
        (position > size).alias("cut"),
    )
    max_scores = candidates.groupBy("participant_id", "conference_id", "cut").agg(
        F.max("score").alias("score")
    )
    order_by = [F.desc("score"), "conference_id", "cut"]
    return top_k_per_group(
        max_scores.filter(F.col("score") < math.inf),
        ["participant_id"],
        order_by,
        top_k,
    )


def _rank_by_popularity(train_visits: DataFrame) -> DataFrame:
    """Return ``conference_id, visitors, last_seq`` with a zero-based ``rank`` and the ``share`` of all participants."""
    counts = train_visits.groupBy("conference_id").agg(
        F.count("*").alias("visitors"), F.max("seq").alias("last_seq")
    )
    order_by = [-F.col("visitors"), *id_bucket_levels("conference_id")]
    n_participants = train_visits.agg(F.count_distinct("participant_id")).scalar()
    ranked = with_blockwise_running_aggregates(
        materialize(counts), [], order_by, rank=count_before()
    )
    return ranked.withColumn("share", F.col("visitors") / n_participants)


def _score_successors(train_visits: DataFrame, conferences: DataFrame) -> DataFrame:
    """Return ``visited, conference_id, last_seq, score``, scored by the share of visitors making that transition."""
    previous_visit = max_before(F.struct("seq", "conference_id"))
    with_previous = with_running_aggregates(
        train_visits,
        ["participant_id"],
        id_bucket_levels("seq"),
        previous=previous_visit,
    ).filter("previous IS NOT NULL")
    latest_visits = train_visits.groupBy("participant_id").agg(
        F.max_by("conference_id", "seq").alias("latest")
    )
    successor = F.explode(F.array_distinct(F.array("conference_id", "latest"))).alias(
        "conference_id"
    )
    visited = F.col("previous.conference_id").alias("visited")
    transitions = join_aggregate(with_previous, latest_visits, "participant_id").select(
        visited, successor
    )
    return (
        transitions.groupBy("visited", "conference_id")
        .count()
        .join(
            conferences.select(F.col("conference_id").alias("visited"), "visitors"),
            "visited",
        )
        .join(conferences.select("conference_id", "last_seq"), "conference_id")
        .select(
            "visited",
            "conference_id",
            "last_seq",
            (F.col("count") / F.col("visitors")).alias("score"),
        )
    )
