"""Stream sources and per-batch folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
SYSLOG_LINE_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def line_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest file first.

    Without ``files_per_batch`` a batch has all files that have landed since the last one.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@contextmanager
def kept(parsed: DataFrame) -> Iterator[DataFrame]:
    """Hold a parsed batch while several outputs are written from it.

    Blocks lost with an executor are parsed again.
    """
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield parsed
    finally:
        parsed.unpersist()


def batch_path(root: str, batch_id: int) -> str:
    """The folder one micro-batch owns under ``root``; a replay overwrites it."""
    return os.path.join(root, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of every batch folder under ``root`` (only batches before ``before`` if given)."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(root)
    except Exception as exc:  # an empty state folder reads as no rows
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        df = spark.createDataFrame([], full)
    return df if before is None else df.filter(F.col("batch") < before)
