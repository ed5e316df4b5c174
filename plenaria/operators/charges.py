"""Apply charges to running totals in arrival order, rejecting any that would take a total out of range.

Up to an account's first rejection, the totals are a running sum that can be computed in parallel for any number of
charges. After that, each decision depends on the previous one, so the remaining charges of a skewed account are folded
sequentially in bounded slices.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.logic import is_true
from plenaria.operators.folding import fold_groups
from plenaria.operators.frames import union_all
from plenaria.operators.groups import split_skewed_groups
from plenaria.operators.running import (
    id_bucket_levels,
    iter_group_slices,
    with_blockwise_running_aggregates,
    sum_before,
)
from plenaria.sources.scratch import materialize


def apply_charges_in_order(charges: DataFrame, max_total: int) -> DataFrame:
    """Accept or reject each of ``charges(account, seq, amount, opening)``, returning ``account, seq, accepted, total``.

    The input columns must not be null. ``opening`` is the account's total before its first charge. A charge is accepted
    if the resulting total is between 0 and ``max_total`` inclusive, and ``total`` is the running total after the charge
    is accepted or rejected.
    """

    def apply_account_charges(account_charges: Iterator[tuple]) -> Iterator[tuple]:
        accepted_sum = 0
        for charge in account_charges:
            if (
                accepted := 0
                <= charge.opening + accepted_sum + charge.amount
                <= max_total
            ):
                accepted_sum += charge.amount
            yield charge.account, charge.seq, accepted, charge.opening + accepted_sum

    def fold_charges(df: DataFrame) -> DataFrame:
        return fold_groups(
            df,
            ["account"],
            ["seq"],
            apply_account_charges,
            "account long, seq long, accepted boolean, total long",
        )

    regular, skewed = split_skewed_groups(
        charges.select("account", "seq", "amount", "opening"), ["account"]
    )
    if skewed is None:
        return fold_charges(regular)
    totals = with_blockwise_running_aggregates(
        skewed, ["account"], id_bucket_levels("seq"), added=sum_before(F.col("amount"))
    )
    totals = materialize(
        totals.selectExpr(
            "account", "seq", "amount", "opening + added + amount AS total"
        )
    )
    out_of_range = totals.filter(~F.col("total").between(0, max_total)).groupBy(
        "account"
    )
    account_state = materialize(
        out_of_range.agg(
            F.min("seq").alias("turn"), F.expr("min_by(total - amount, seq) AS opening")
        )
    )
    joined = totals.join(account_state.drop("opening"), "account", "left")
    needs_fold = is_true(F.col("seq") >= F.col("turn"))
    results = [
        fold_charges(regular),
        joined.filter(~needs_fold).selectExpr(
            "account", "seq", "true AS accepted", "total"
        ),
    ]
    for slice_df in iter_group_slices(
        joined.filter(needs_fold).select("account", "seq", "amount"), ["account"]
    ):
        results.append(
            materialize(fold_charges(slice_df.join(account_state, "account")))
        )
        account_state = (
            results[-1]
            .groupBy("account")
            .agg(F.max_by("total", "seq").alias("opening"))
        )
    return union_all(results)
