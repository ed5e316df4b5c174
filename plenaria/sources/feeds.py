"""Incremental feed ingestion: offset ranges of a stored feed, and the inbox folder that streams read from."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.schema import TABLES
from plenaria.sources.files import Folder


def filter_after_offset(feed_df: DataFrame, offset: int | None) -> DataFrame:
    """Return the rows whose offset (the first column) is greater than ``offset``, or all rows if it is ``None``."""
    return (
        feed_df
        if offset is None
        else feed_df.filter(F.col(feed_df.columns[0]) > offset)
    )


def get_latest_offset(feed_df: DataFrame) -> int | None:
    """Return the highest offset in a feed, or ``None`` if the feed is empty."""
    return feed_df.agg(F.max(feed_df.columns[0])).first()[0]


def split_by_offset_range(feed_df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a feed into ``num_splits`` ascending offset ranges of roughly equal size that cover every row."""
    if num_splits == 1:
        return [feed_df]
    offset_col = F.col(feed_df.columns[0])
    quantiles = [i / num_splits for i in range(1, num_splits)]
    bounds = feed_df.agg(
        F.percentile_approx(offset_col, quantiles, 100 * num_splits)
    ).first()[0] or [0] * len(quantiles)
    splits = [
        filter_after_offset(feed_df, low).filter(offset_col <= high)
        for low, high in zip([None, *bounds], bounds)
    ]
    return [*splits, filter_after_offset(feed_df, bounds[-1])]


class Inbox:
    """The landing area for one feed. Deliveries are stored as Parquet folders at ``<root>/<table>/delivery-*``.

    Each delivery is written under a staging name and then renamed, so a micro-batch sees all of its files or none.
    """

    def __init__(self, spark: SparkSession, root: str, table: str):
        self._spark = spark
        self._schema = TABLES[table]
        self._folder = Folder(spark, f"{root}/{table}")

    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` as a new delivery."""
        staging_name = f"_draft-{uuid4().hex}"
        df.select(*self._schema.names).write.parquet(
            f"{self._folder.path}/{staging_name}"
        )
        self._folder.publish(
            staging_name, f"delivery-{len(self._folder.names('delivery-*')):08d}"
        )

    def delivered(self) -> DataFrame:
        """Read all existing deliveries as a batch DataFrame."""
        paths = [
            f"{self._folder.path}/{name}" for name in self._folder.names("delivery-*")
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def stream(self) -> DataFrame:
        """Read the deliveries as a streaming DataFrame with the table's declared schema."""
        return self._spark.readStream.schema(self._schema).parquet(
            f"{self._folder.path}/delivery-*"
        )
