"""Bounded-error reports and reproducible sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both are mergeable
partial aggregates, so a hot group costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrail.functions.times import utc_day_of_seconds

# Relative standard deviation of the distinct-count sketches (16k registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_host(loadable_logins: DataFrame) -> DataFrame:
    return (loadable_logins.groupBy("node")
            .agg(F.approx_count_distinct("username", DISTINCT_RSD).cast("double").alias("users_estimate")))


def approx_distinct_sources_daily(loadable_logins: DataFrame) -> DataFrame:
    return (loadable_logins.groupBy(utc_day_of_seconds(F.col("epoch_sec")).alias("day"))
            .agg(F.approx_count_distinct("ip", DISTINCT_RSD).cast("double").alias("sources_estimate")))


def top_failed_sources(attempts: DataFrame, share: float = 0.01) -> DataFrame:
    """Source addresses behind at least ``share`` of all failed logins.

    Per-address counts are a partial aggregation (map-side combined), so the
    shuffle carries one row per address and task; the total is attached as a
    one-row side.  The counts are exact, which is within any error bound.
    """
    counts = attempts.groupBy("ip").agg(F.count(F.lit(1)).alias("f"))
    total = counts.agg(F.sum("f").alias("n")).withColumn("_k", F.lit(1))
    return (counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .filter(F.col("f") >= share * F.col("n"))
            .select("ip", F.col("f").cast("double").alias("failures_estimate")))


def session_duration_quantiles(spans: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of session length per host."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (spans.groupBy("node").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("node", "sessions", *[F.col("_q")[i].cast("double").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])]))


def sample_lines_per_host(records: DataFrame, per_host: int = 100, seed: int = 17) -> DataFrame:
    """A reproducible uniform sample of each host's lines for manual review.

    Every line gets a pseudo-random number from a hash of its id, its text and
    ``seed``, and each host's ``per_host`` smallest are kept: all lines of a quiet
    host.  The same seed gives the same sample on any cluster.  A task ships at
    most ``per_host`` rows per host.
    """
    u = F.pmod(F.xxhash64(F.col("line_id"), F.col("value"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    ranked = (records.filter(F.col("node").isNotNull()).withColumn("sample_key", u)
              .withColumn("_r", F.row_number().over(Window.partitionBy("node").orderBy("sample_key", "line_id"))))
    return (ranked.filter(F.col("_r") <= per_host)
            .select("node", "line_id", "file", "received_at", "value", "sample_key"))
