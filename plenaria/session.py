"""Spark session creation, and the session settings that this library reads or relies on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.plenaria.maxGroupRows"
MAX_SERIAL_ROWS_KEY = "spark.plenaria.maxSerialRows"
MAX_TASK_ROWS_KEY = "spark.plenaria.maxTaskRows"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs run many small stages. These settings avoid per-stage call-site capture and code recompilation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    # By default, AQE doesn't split a skewed join partition if it is under five times the median size, or if splitting
    # it would add a shuffle. Spark's size thresholds are left at their defaults.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured for this library. ``settings`` override the defaults."""
    spark = (
        SparkSession.builder.appName("plenaria")
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _apply_default_settings(spark, _SESSION_DEFAULTS)
    return spark


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store, instead of the on-heap one, for streams started in this context.

    Explicit session settings take precedence. A stream copies the settings when it starts, so the session's original
    configuration is restored on exit.
    """
    added_keys = _apply_default_settings(spark, _STATE_STORE_DEFAULTS)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a task processes before the key is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "100000"))


def get_max_serial_rows(spark: SparkSession) -> int:
    """Return the maximum rows that a task processes sequentially before the rest are deferred to the next pass."""
    return int(spark.conf.get(MAX_SERIAL_ROWS_KEY, "2000000"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum rows per task, across all its keys, when partitioning by row count."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, "500000"))


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
