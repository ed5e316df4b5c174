"""Answer point-in-time queries using the database state at each query's position in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null, first_matching_label
from plenaria.operators.frames import union_all
from plenaria.operators.joins import join_aggregate, mark_matches
from plenaria.operators.running import (
    id_bucket_levels,
    with_blockwise_running_aggregates,
    sum_before,
)
from plenaria.operators.sieve import prefilter_by_keys
from plenaria.plans.facts import PRESENCE_KEY, get_presences, get_visits
from plenaria.plans.replay.identity import get_deletions, get_resolved_lookups
from plenaria.sources.database import Database
from plenaria.sources.requests import get_presence_requests
from plenaria.sources.scratch import materialize


def answer_presence(db: Database, identities: DataFrame) -> DataFrame:
    """Return ``seq, outcome`` for presence queries, where the outcome is ``invalid``, ``present`` or ``absent``.

    An admission exists exactly as long as its participant, so resolving the participant and conference ids is enough.
    """
    queries = get_presence_requests(db).select(
        "seq", "on_date", all_not_null(*PRESENCE_KEY).alias("valid")
    )
    for table, column in (
        ("participants", "participant_id"),
        ("conferences", "conference_id"),
    ):
        queries = queries.join(
            get_resolved_lookups(identities, table, column), "seq", "left"
        )
    outcome = first_matching_label(
        {"invalid": ~F.col("valid"), "present": F.col("present")}, "absent"
    )
    participant_ids = get_resolved_lookups(
        identities, "participants", "participant_id"
    ).drop("seq")
    presences = get_presences(
        db.with_tables(admissions=prefilter_by_keys(db["admissions"], participant_ids))
    )
    return mark_matches(queries, presences, "present").select(
        "seq", outcome.alias("outcome")
    )


def answer_reports(db: Database, identities: DataFrame) -> DataFrame:
    """Return ``seq, outcome, n_participants`` for report queries on existing conferences.

    The count excludes participants deleted before the query.
    """
    requests = (
        db["requests"]
        .filter("verb = 'report' AND entity = 'conference'")
        .select("seq")
        .distinct()
    )
    queries = materialize(
        get_resolved_lookups(identities, "conferences", "conference_id").join(
            requests, "seq"
        )
    )
    sessions = prefilter_by_keys(db["sessions"], queries.select("conference_id"))
    prefiltered_db = db.with_tables(
        sessions=sessions,
        admissions=prefilter_by_keys(db["admissions"], sessions.select("session_id")),
    )
    visits = get_visits(prefiltered_db).join(
        get_deletions(identities, "participants", "seq"), "participant_id", "left"
    )
    counts_by_delete_seq = materialize(
        visits.groupBy("conference_id", "seq").agg(F.count("*").alias("leaving"))
    )
    totals = counts_by_delete_seq.groupBy("conference_id").agg(
        F.sum("leaving").alias("total")
    )
    timeline = union_all([queries, counts_by_delete_seq.filter("seq IS NOT NULL")])
    running_counts = with_blockwise_running_aggregates(
        timeline,
        ["conference_id"],
        id_bucket_levels("seq"),
        gone=sum_before(F.col("leaving")),
    )
    return join_aggregate(
        running_counts.filter("leaving IS NULL"), totals, "conference_id", "left"
    ).select(
        "seq",
        F.lit("answered").alias("outcome"),
        (F.zeroifnull("total") - F.col("gone")).alias("n_participants"),
    )
