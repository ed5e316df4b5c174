"""Group conference insert requests that may conflict with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.operators.components import with_component
from plenaria.operators.joins import join_aggregate
from plenaria.sources.database import Source, open_database
from plenaria.sources.requests import parse_requests
from plenaria.sources.scratch import materialize


def booking_conflict_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group conference insert requests into connected components by shared venue or funder.

    Groups can be processed independently, and each is identified by the ``seq`` of its earliest request.
    Columns: ``seq, group_seq, group_size``.
    """
    requests = materialize(
        parse_requests(
            open_database(spark, source), "insert", "conference", "venue_id", "funder"
        )
    )
    resource_keys = requests.select(
        "seq", F.posexplode(F.array(F.col("venue_id").cast("string"), "funder"))
    )
    components = with_component(
        requests.select("seq"), "seq", resource_keys, ["pos", "col"], "group_seq"
    )
    group_sizes = components.groupBy("group_seq").agg(F.count("*").alias("group_size"))
    return join_aggregate(components, group_sizes, "group_seq").select(
        "seq", "group_seq", "group_size"
    )
