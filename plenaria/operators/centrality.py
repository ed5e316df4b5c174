"""PageRank on a bipartite membership graph: scores propagate from members to their groups and back."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.operators.joins import join_aggregate
from plenaria.sources.scratch import materialize


class _ChebyshevStep(NamedTuple):
    """Weights of the previous update and the residual in the next update, and the remaining fraction of the error."""

    momentum: float
    gain: float
    error_left: float


def membership_rank(
    memberships: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``score = 1 - damping + damping * returned`` for distinct ``memberships(member, group)``.

    Each member splits its score evenly across its groups, and each group splits its total evenly across its members.
    Scores are aggregated per group, so large groups are never expanded into pairs. Returns ``member, n_groups, score``.

    The relative error of every score is at most ``tolerance``. This holds once no residual exceeds
    ``tolerance * (1 - damping)``, because the inverse of the system matrix has no negative entries.
    """
    memberships = materialize(memberships)
    members = memberships.groupBy("member").agg(F.count("*").alias("n_groups"))
    members = materialize(
        members.withColumns({"score": F.lit(1.0), "move": F.lit(0.0)})
    )
    residual = 1 - damping + damping * F.col("returned") - F.col("score")
    max_residual = tolerance * (1 - damping)
    for step in _chebyshev_steps(damping):
        updated = members.withColumn("score", F.expr("score + move"))
        propagated = updated.join(_propagate_scores(memberships, updated), "member")
        delta = step.momentum * F.col("move") + step.gain * residual
        members = materialize(
            propagated.withColumns({"move": delta, "residual": residual}).drop(
                "returned"
            )
        )
        if (
            step.error_left <= max_residual
            and members.filter(F.abs("residual") > max_residual).isEmpty()
        ):
            break
    return members.select("member", "n_groups", "score")


def _propagate_scores(memberships: DataFrame, members: DataFrame) -> DataFrame:
    shares = (
        memberships.join(members, "member")
        .groupBy("group")
        .agg(F.expr("avg(score / n_groups) AS share"))
    )
    return (
        join_aggregate(memberships, shares, "group")
        .groupBy("member")
        .agg(F.sum("share").alias("returned"))
    )


def _chebyshev_steps(damping: float) -> Iterator[_ChebyshevStep]:
    """Yield the coefficients for each step of the Chebyshev iteration.

    The member-group-member transition matrix has eigenvalues between 0 and 1. With these bounds, Chebyshev iteration
    converges in one to two dozen steps, whereas power iteration needs about sixty.
    """
    centre, radius = 1 - damping / 2, damping / 2
    ratio, remaining_error = radius / centre, 1.0
    yield _ChebyshevStep(0.0, 1 / centre, remaining_error)
    while True:
        gain = 1 / (centre - ratio * radius / 2)
        prev_ratio, ratio = ratio, gain * radius / 2
        remaining_error *= prev_ratio
        yield _ChebyshevStep(prev_ratio * ratio, gain, remaining_error)
