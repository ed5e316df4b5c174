"""Attendance forecasting for planned conferences.

Attendance scales with programme size and funding, and its distribution is heavy-tailed. The model is therefore
linear in log space, so it predicts typical attendance and is not biased upwards by a few very large conferences.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.spreading import repartition_by_size
from plenaria.plans.facts import sum_per_conference
from plenaria.plans.learning.linear import LinearModel, clip
from plenaria.plans.reports.figures import conference_attendance
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, open_warehouse

_MODEL_TABLE = "attendance_model"
_MAX_COST = 100_000
_MAX_DAYS = 7
_MAX_LOG_ATTENDANCE = 25


def forecast_attendance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Train on conferences that start before ``cutoff``, save the model, and forecast attendance for later ones.

    Columns: ``conference_id, actual, predicted``. Admissions to the later conferences are used only for ``actual``.
    """
    db = open_database(spark, source)
    conferences = materialize(
        _get_conference_attributes(db).join(
            conference_attendance(spark, db), "conference_id"
        )
    )
    past_conferences = conferences.filter(
        (F.col("start_date") < F.lit(cutoff)) & (F.col("n_sessions") > 0)
    )
    train_df = past_conferences.withColumns(
        {"label": F.log1p("n_participants"), "weight": F.lit(1.0)}
    )
    model = LinearModel.fit(train_df, _build_features(), "gaussian")
    model.save(open_warehouse(spark, output, _MODEL_TABLE), _MODEL_TABLE)
    holdout_df = conferences.filter(F.col("start_date") >= F.lit(cutoff))
    return holdout_df.select(
        "conference_id",
        F.col("n_participants").alias("actual"),
        _predict_attendance(model),
    )


def score_conferences(
    spark: SparkSession, source: Source, model_folder: str
) -> DataFrame:
    """Return ``conference_id, predicted`` for every conference, using the model from :func:`forecast_attendance`."""
    model = LinearModel.load(Warehouse(spark, model_folder), _MODEL_TABLE)
    return _get_conference_attributes(open_database(spark, source)).select(
        "conference_id", _predict_attendance(model)
    )


def _get_conference_attributes(db: Database) -> DataFrame:
    """Return the attributes of each conference that are known before any bookings are made."""
    kind_counts = [
        F.count_if(F.col("kind") == kind).alias(f"n_{kind}s")
        for kind in ("talk", "extra")
    ]
    entries = db.with_tables(
        agenda=repartition_by_size(db["agenda"], "session_id")
    ).once("agenda", "kind", "session_id")
    agenda_counts = sum_per_conference(
        db, entries.groupBy("session_id").agg(*kind_counts)
    )
    session_counts = (
        db["sessions"].groupBy("conference_id").agg(F.count("*").alias("n_sessions"))
    )
    conferences = db["conferences"].select(
        "conference_id", "sponsor", "cost", "start_date", "end_date"
    )
    attributes = conferences.join(session_counts, "conference_id", "left").join(
        agenda_counts, "conference_id", "left"
    )
    return attributes.fillna(0, ["n_sessions", "n_talks", "n_extras"])


def _build_features() -> dict[str, Column]:
    return {
        "log_sessions": F.log1p("n_sessions"),
        "log_talks": F.log1p("n_talks"),
        "log_extras": F.log1p("n_extras"),
        "log_days": F.log1p(clip(F.datediff("end_date", "start_date"), 0, _MAX_DAYS)),
        "log_cost": F.log1p(clip(F.col("cost"), 0, _MAX_COST)),
        "has_cost": F.col("cost") > 0,
        "has_sponsor": F.col("sponsor").isNotNull(),
    }


def _predict_attendance(model: LinearModel) -> Column:
    """Return the predicted attendance, or 0 for conferences without sessions, which cannot have admissions."""
    prediction = F.expm1(clip(model.margin(_build_features()), 0, _MAX_LOG_ATTENDANCE))
    return F.when(F.col("n_sessions") > 0, prediction).otherwise(0.0).alias("predicted")
