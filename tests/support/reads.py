"""Track the rows read and the files scanned by a Spark job."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows as ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def record_file_scans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[tuple[str, str]]:
    """Return a list that collects ``(output path, plan line)`` for each file scan in later Parquet writes by ``spark``."""
    scans = []
    original_write = DataFrameWriter.parquet

    def write_and_record_scans(writer: DataFrameWriter, path: str, **options) -> None:
        if writer._df.sparkSession is spark:
            plan = writer._df._jdf.queryExecution().sparkPlan().toString()
            scans.extend(
                (path, line) for line in plan.splitlines() if "FileScan" in line
            )
        original_write(writer, path, **options)

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_scans)
    return scans
