"""Logistic regression for the probability that an admitted participant takes an active role.

Age and lead time are binned, so any number of admissions aggregates to a bounded table of counts, and training
iterates over that table instead of the feed. Every title, however rare, is target-encoded as its log-odds of being
active. The encodings are stored in a separate table alongside the model, so title cardinality is not limited.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null
from plenaria.functions.text import is_yes, normalize_text
from plenaria.plans.learning.linear import LinearModel, clip
from plenaria.sources.database import Database, Source, open_database
from plenaria.sources.scratch import materialize
from plenaria.sources.warehouse import Warehouse, open_warehouse, replace

_MODEL_TABLE = "active_role_model"
_TITLE_ODDS_TABLE = "active_role_titles"
# Smoothing pseudo-count that shrinks rare titles towards the overall active rate.
_PRIOR_ADMISSIONS = 10
_FEATURE_COLUMNS = ["title", "age_band", "weeks_ahead", "is_keynote"]


def predict_participant_flag(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Train on admissions booked before ``cutoff``, save the model, and score the later ones.

    Columns: ``seq, is_active, probability``. Only admissions with an existing participant and session are included.
    """
    admissions = _get_admission_attributes(open_database(spark, source))
    is_before_cutoff = F.col("admitted_at") < F.lit(cutoff).cast("timestamp_ntz")
    labelled = admissions.filter(is_before_cutoff).filter("is_active IS NOT NULL")
    # Use one example per feature combination, labelled with its active rate. Heavily weighted labels of exactly 0 or 1
    # would make the fit diverge.
    counts = labelled.groupBy(*_FEATURE_COLUMNS).agg(
        F.count_if("is_active").alias("active"), F.count("*").alias("weight")
    )
    train_df = materialize(
        counts.withColumn("label", F.col("active") / F.col("weight"))
    )
    title_odds = materialize(_compute_title_log_odds(train_df))
    model = LinearModel.fit(
        train_df.join(title_odds, "title", "left"), _build_features(), "binomial"
    )
    model.save(
        open_warehouse(spark, output, _MODEL_TABLE),
        _MODEL_TABLE,
        replace(_TITLE_ODDS_TABLE, title_odds),
    )
    return (
        admissions.filter(~is_before_cutoff)
        .join(title_odds, "title", "left")
        .select("seq", "is_active", _predict_probability(model))
    )


def score_admissions(
    spark: SparkSession, source: Source, model_folder: str
) -> DataFrame:
    """Return ``seq, probability`` for every admission, using the model from :func:`predict_participant_flag`."""
    warehouse = Warehouse(spark, model_folder)
    admissions = _get_admission_attributes(open_database(spark, source)).join(
        warehouse.read(_TITLE_ODDS_TABLE), "title", "left"
    )
    return admissions.select(
        "seq", _predict_probability(LinearModel.load(warehouse, _MODEL_TABLE))
    )


def _get_admission_attributes(db: Database) -> DataFrame:
    flags = is_yes("participant_flag").alias("is_active"), is_yes("keynote_flag").alias(
        "is_keynote"
    )
    required_columns = ["session_id", "participant_id", "admitted_at"]
    admissions = db.once("admissions", *required_columns, *flags).filter(
        all_not_null(*required_columns)
    )
    participants = db["participants"].select(
        "participant_id", normalize_text("title").alias("title"), "birth_date"
    )
    age = F.year("admitted_at") - F.year("birth_date")
    days_ahead = F.datediff("session_date", F.col("admitted_at").cast("date"))
    binned_columns = {
        "age_band": F.floor(clip(age, 15, 90) / 5),
        "weeks_ahead": F.floor(clip(days_ahead, 0, 98) / 7),
    }
    return (
        admissions.join(db["sessions"], "session_id")
        .join(participants, "participant_id")
        .withColumns(binned_columns)
    )


def _compute_title_log_odds(train_df: DataFrame) -> DataFrame:
    """Return ``title, title_odds``: each title's smoothed log-odds of being active, minus the overall log-odds."""
    n_active, n_total = train_df.agg(
        F.zeroifnull(F.sum("active")), F.zeroifnull(F.sum("weight"))
    ).first()
    base_rate = (n_active + 1) / (n_total + 2)
    smoothed_rate = (F.sum("active") + _PRIOR_ADMISSIONS * base_rate) / (
        F.sum("weight") + _PRIOR_ADMISSIONS
    )
    log_odds_ratio = F.log(
        smoothed_rate / (1 - smoothed_rate) * ((1 - base_rate) / base_rate)
    )
    return (
        train_df.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(log_odds_ratio.alias("title_odds"))
    )


def _build_features() -> dict[str, Column]:
    return {
        "age_band": F.col("age_band"),
        "age_unknown": F.col("age_band").isNull(),
        "weeks_ahead": F.col("weeks_ahead"),
        "date_unknown": F.col("weeks_ahead").isNull(),
        "is_keynote": F.col("is_keynote"),
        "title_odds": F.col("title_odds"),
        "title_unknown": F.col("title").isNull(),
    }


def _predict_probability(model: LinearModel) -> Column:
    return (1 / (1 + F.exp(-model.margin(_build_features())))).alias("probability")
