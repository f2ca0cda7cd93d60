"""Windowed counts over streamed audit lines, with late lines set aside.

Both streams judge lateness per line against its arrival time, write every
batch's contribution to a folder named after the batch (overwritten on
replay), and read the result as the sum of all contributions, so restarts
neither lose nor double-count a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtrail.functions.times import truncate_seconds
from logtrail.operators import audit as A
from logtrail.operators import logins as L
from logtrail.functions.tokens import kv, token
from logtrail.streaming.common import kept, read_batches, write_batch

HOUR = 3600


def _start(lines: DataFrame, load, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# -- hourly record counts ------------------------------------------------------

HOURLY_DELTA = T.StructType([T.StructField("node", T.StringType()), T.StructField("hour", T.TimestampType()),
                             T.StructField("records", T.LongType()), T.StructField("late", T.LongType())])


def start_hourly_event_counts_stream(lines: DataFrame, state: str, checkpoint: str,
                                     allowed_lateness: int = 2 * HOUR, name: str = "hourly-counts",
                                     available_now: bool = True) -> StreamingQuery:
    """Per host and event hour: on-time records and late ones.

    A line is late when it arrives more than ``allowed_lateness`` seconds
    after the end of its hour; late lines go to ``state/late``.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        events = A.parse_audit(batch).filter(F.col("type").isNotNull() & F.col("epoch_sec").isNotNull())
        hour_start = F.col("epoch_sec") - F.pmod(F.col("epoch_sec"), F.lit(HOUR))
        closes = (hour_start + HOUR + allowed_lateness) * 1_000_000
        late = F.unix_micros("received_at") > closes
        # Only late lines still need their text.
        flagged = events.select("line_id", "received_at", "node", truncate_seconds(F.col("epoch_sec"), HOUR).alias("hour"),
                                F.when(late, F.col("value")).alias("value"), late.alias("_late"))
        with kept(flagged) as lines_of_batch:
            write_batch(lines_of_batch.filter("_late").drop("_late"), os.path.join(state, "late"), batch_id)
            delta = lines_of_batch.groupBy("node", "hour").agg(
                F.count(F.when(~F.col("_late"), F.lit(1))).alias("records"),
                F.count(F.when(F.col("_late"), F.lit(1))).alias("late"))
            write_batch(delta, os.path.join(state, "deltas"), batch_id)

    return _start(lines, load, checkpoint, name, available_now)


def read_hourly_event_counts(spark: SparkSession, state: str) -> DataFrame:
    deltas = read_batches(spark, os.path.join(state, "deltas"), HOURLY_DELTA)
    return deltas.groupBy("node", "hour").agg(F.sum("records").alias("records"), F.sum("late").alias("late"))


# -- failed-login alert windows --------------------------------------------------

SEEN = T.StructType([T.StructField("value", T.StringType()), T.StructField("window_day", T.LongType())])
COUNTED = T.StructType([T.StructField("ip", T.StringType()), T.StructField("window_start", T.LongType()),
                        T.StructField("value", T.StringType()), T.StructField("node", T.StringType()),
                        T.StructField("window_day", T.LongType())])
PROGRESS = T.StructType([T.StructField("watermark", T.LongType())])
ALERT = T.StructType([T.StructField("ip", T.StringType()), T.StructField("window_start", T.TimestampType()),
                      T.StructField("window_end", T.TimestampType()), T.StructField("failures", T.LongType()),
                      T.StructField("hosts", T.LongType())])


def _alerts(counted: DataFrame, window_seconds: int, min_failures: int) -> DataFrame:
    return (counted.groupBy("ip", "window_start")
            .agg(F.count_distinct("value").alias("failures"), F.count_distinct("node").alias("hosts"))
            .filter(F.col("failures") >= min_failures)
            .select("ip", F.timestamp_seconds("window_start").alias("window_start"),
                    F.timestamp_seconds(F.col("window_start") + window_seconds).alias("window_end"),
                    "failures", "hosts"))


def start_failed_login_alert_stream(lines: DataFrame, state: str, checkpoint: str, window_seconds: int = 600,
                                    min_failures: int = 10, allowed_lateness: int = HOUR,
                                    name: str = "failed-login-alerts", available_now: bool = True
                                    ) -> StreamingQuery:
    """Brute-force alerts: sources with ``min_failures`` failed logins in a fixed window.

    Each distinct failed-line value counts once, judged by its first
    arrival; it counts only if it arrives at most ``allowed_lateness``
    seconds after its window ends, otherwise it goes to ``state/late``.  A
    window is final once the latest arrival seen is past its end plus the
    lateness; its alert is then appended to ``state/final`` exactly once.

    Values already handled are remembered under ``state/seen``, and those that
    count under ``state/counted``, both with the day of their window and sorted by it.
    A copy arriving after its window is final cannot count any more, so each
    batch looks only for days whose windows can still be open or have just
    closed, and Parquet skips files without such days: the rows that a batch reads do
    not grow with the history, nor its number of files with the days in it.
    This relies on lines arriving in the order they were received.
    """
    spark = lines.sparkSession

    def load(batch: DataFrame, batch_id: int) -> None:
        attempts = (L.failed_logins(A.parse_audit(L.login_lines(batch, "failed"))).filter(F.col("epoch_sec").isNotNull())
                    .withColumn("ip", kv(token("tokens", L.IP_TOKEN))).filter(F.col("ip").isNotNull()))
        firsts = (attempts.groupBy("value")
                  .agg(F.min("received_at").alias("first_at"), F.first("ip").alias("ip"),
                       F.first("node").alias("node"), F.first("epoch_sec").alias("epoch_sec"))
                  .withColumn("window_start",
                              F.col("epoch_sec") - F.pmod(F.col("epoch_sec"), F.lit(window_seconds))))
        progress = read_batches(spark, os.path.join(state, "progress"), PROGRESS, before=batch_id)
        before = progress.agg(F.max("watermark")).first()[0]
        seen = read_batches(spark, os.path.join(state, "seen"), SEEN, before=batch_id)
        if before is not None:
            oldest_open = (before - window_seconds - allowed_lateness) // 86400
            seen = seen.filter(F.col("window_day") >= oldest_open)
        late = (F.unix_micros("first_at")
                > (F.col("window_start") + window_seconds + allowed_lateness) * 1_000_000)
        unseen = (firsts.join(seen.select("value"), "value", "left_anti")
                  .withColumn("window_day", F.floor(F.col("window_start") / 86400)))
        with kept(unseen) as fresh:
            write_batch(fresh.filter(late).select("value", "ip", "node", "window_start", "first_at"),
                        os.path.join(state, "late"), batch_id)
            by_day = fresh.sortWithinPartitions("window_day")
            write_batch(by_day.filter(~late).select("ip", "window_start", "value", "node", "window_day"),
                        os.path.join(state, "counted"), batch_id)
            write_batch(by_day.select("value", "window_day"), os.path.join(state, "seen"), batch_id)
        now = batch.agg(F.max(F.unix_seconds("received_at"))).first()[0]
        now = max(v for v in (before, now) if v is not None) if (before or now) else None
        write_batch(spark.createDataFrame([(now,)], PROGRESS), os.path.join(state, "progress"), batch_id)
        if now is None:
            return
        closes = F.col("window_start") + window_seconds + allowed_lateness
        counted = read_batches(spark, os.path.join(state, "counted"), COUNTED, before=batch_id + 1)
        finished = counted.filter((closes < now) & (F.col("window_day") <= (now - window_seconds - allowed_lateness) // 86400))
        if before is not None:
            finished = finished.filter((closes >= before) & (F.col("window_day") >= oldest_open))
        write_batch(_alerts(finished, window_seconds, min_failures), os.path.join(state, "final"), batch_id)

    return _start(lines, load, checkpoint, name, available_now)


def read_alerts(spark: SparkSession, state: str, window_seconds: int = 600, min_failures: int = 10) -> DataFrame:
    """Every alert window so far, final or still open."""
    counted = read_batches(spark, os.path.join(state, "counted"), COUNTED)
    return _alerts(counted, window_seconds, min_failures)
