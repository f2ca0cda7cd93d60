"""Typed, partitioned tables built from the raw lines, with quarantines.

These are the ingestion layer for analysts: one row per usable record with
proper types, partitioned so that a day (or a delivery target and day) can be
pruned on read and re-loaded on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.functions.times import syslog_epoch_seconds, utc_day_of_seconds, utc_day_of_timestamp
from logtrail.functions.tokens import first_token_value
from logtrail.operators import syslog as SY
from logtrail.operators.audit import may_lack_type
from logtrail.operators.rows import keep_where

AUDIT_TABLE_COLUMNS = ["line_id", "received_at", "node", "type", "event_time", "serial", "auid", "ses", "res"]
SYSLOG_TABLE_COLUMNS = ["received_at", "message", "ciid", "item", "hostname", "delivery", "vdc",
                        "event_time", "pri"]


def structured_audit_rows(events: DataFrame) -> DataFrame:
    """Typed audit rows plus ``received_day`` and ``event_day``; lines without a type are not included."""
    typed = events.filter(F.col("type").isNotNull())
    return typed.select(
        "line_id", "received_at", "node", "type",
        F.timestamp_millis("epoch_ms").alias("event_time"), "serial",
        first_token_value("tokens", "auid=").alias("auid"),
        first_token_value("tokens", "ses=").alias("ses"),
        F.regexp_replace(first_token_value("tokens", "res="), "'\\z", "").alias("res"),
        utc_day_of_timestamp(F.col("received_at")).alias("received_day"),
        utc_day_of_seconds(F.floor(F.col("epoch_ms") / 1000)).alias("event_day"))


def write_structured_audit(events: DataFrame, path: str, quarantine: str | None = None) -> None:
    """Write the typed audit table partitioned by UTC receive day and event day.

    Partitions are overwritten dynamically: loading what was received on a day
    replaces that day's receipts only.  Lines that arrive late keep their event
    day beside what earlier loads brought for it.  Lines without a type go to ``quarantine``.
    """
    if quarantine:
        (events.filter(may_lack_type()).filter(F.col("type").isNull()).select("line_id", "file", "received_at", "value")
         .write.mode("append").parquet(quarantine))
    # Rebalance by the partition column so each day is written by a few
    # right-sized tasks (hot days are split), not by every input task.
    (structured_audit_rows(events).hint("rebalance", "received_day", "event_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("received_day", "event_day").parquet(path))


def structured_syslog_rows(lines: DataFrame, year: int = SY.DEFAULT_YEAR) -> DataFrame:
    """Distinct well-formed envelopes, typed, with ``target`` and ``received_day``."""
    classified = SY.classify_envelopes(lines.select("received_at", "value").distinct())
    good = keep_where(classified, F.col("reason").isNull())
    pri = F.regexp_extract("message", r"^<(\d+)>", 1)
    return good.select(
        "received_at", *SY.FIELDS,
        F.timestamp_seconds(syslog_epoch_seconds(F.col("message"), year)).alias("event_time"),
        F.when(pri != "", pri.try_cast("int")).alias("pri"),
        F.concat(F.lit("t-"), F.col("delivery")).alias("target"),
        utc_day_of_timestamp(F.col("received_at")).alias("received_day"))


def write_structured_syslog(lines: DataFrame, path: str, quarantine: str | None = None,
                            year: int = SY.DEFAULT_YEAR) -> None:
    """Write typed envelopes partitioned by delivery target and receive day.

    Redelivered copies are dropped; rejects go to ``quarantine`` with their
    reason.  The delivery is kept as a column; the partition value carries a
    ``t-`` prefix so that empty and numeric-looking targets survive.
    """
    if quarantine:
        SY.syslog_rejects(lines).write.mode("append").parquet(quarantine)
    (structured_syslog_rows(lines, year).hint("rebalance", "target", "received_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("target", "received_day").parquet(path))
