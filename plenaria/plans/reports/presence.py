"""Check whether a participant is admitted to a conference on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.messages import (
    NOT_REGISTERED_TEMPLATE,
    REGISTERED_TEMPLATE,
    message,
)
from plenaria.operators.joins import mark_matches
from plenaria.plans.facts import PRESENCE_KEY, get_presences
from plenaria.sources.database import Source, open_database
from plenaria.sources.requests import get_presence_requests


def check_presence(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate all presence requests in one join. A request with a null or unparseable field evaluates to false.

    Columns: ``seq, participant_id, conference_id, on_date, is_present, message``.
    """
    db = open_database(spark, source)
    requests = get_presence_requests(db)
    presences = get_presences(
        db, days=requests.select("conference_id", "on_date").distinct()
    )
    message_col = F.when(
        F.col("is_present"), message(REGISTERED_TEMPLATE, *PRESENCE_KEY)
    ).otherwise(message(NOT_REGISTERED_TEMPLATE, *PRESENCE_KEY))
    return mark_matches(requests, presences, "is_present").withColumn(
        "message", message_col
    )
