"""Parquet tables of raw lines, one per input kind, in a common folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

AUDIT_LINES = "audit_lines"
SYSLOG_LINES = "syslog_lines"
SALES_LINES = "sales_lines"
LOGIN_STORE = "login_store"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Read one table of the folder; columns are pruned later by the optimizer.

    Parsing raw lines is CPU-bound.  ``min_partitions`` deals the rows of a table
    in few files to so many tasks, at the cost of a shuffle.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return df.repartition(min_partitions) if min_partitions else df
