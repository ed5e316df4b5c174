"""Annual and cumulative spending per funder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null
from plenaria.plans.facts import sum_per_conference
from plenaria.sources.database import Source, open_database


def funder_spend_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each funder's costs by conference start year, with a running total and the remaining budget.

    Columns: ``funder, start_year, base_cost, talk_cost, extra_cost, spent_to_date, budget_left``. ``budget_left`` is
    null for a funder without a budget.
    """
    db = open_database(spark, source)
    cost_aggs = [
        F.sum(F.when(F.col("kind") == kind, F.col("cost"))).alias(f"{kind}_cost")
        for kind in ("talk", "extra")
    ]
    agenda_costs = sum_per_conference(
        db,
        db.once("agenda", "kind", "session_id", "cost")
        .groupBy("session_id")
        .agg(*cost_aggs),
    )
    conferences = (
        db["conferences"]
        .filter(all_not_null("funder", "start_date"))
        .withColumnRenamed("cost", "base_cost")
    )
    annual_costs = (
        conferences.join(agenda_costs, "conference_id", "left")
        .groupBy("funder", F.year("start_date").alias("start_year"))
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in ("base_cost", "talk_cost", "extra_cost")
            )
        )
    )
    cumulative_window = Window.partitionBy("funder").orderBy("start_year")
    ledger = annual_costs.withColumn(
        "spent_to_date",
        F.sum(F.expr("base_cost + talk_cost + extra_cost")).over(cumulative_window),
    )
    with_budget = ledger.join(db["funders"], "funder", "left")
    return with_budget.withColumn(
        "budget_left", F.col("budget") - F.col("spent_to_date")
    ).drop("budget")
