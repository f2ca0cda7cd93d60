"""Audit records: tokens, host, event type and event time of raw audit lines.

An audit record is a line of space-separated tokens, mostly ``key=value``:
``node=<host> type=<TYPE> msg=audit(<sec>.<ms>:<serial>): ...``.  Fields are
addressed by position, as the collection format fixes them, so a line without
a ``node=`` token has its type value in the host position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtrail.functions.times import (
    audit_header_compat_key,
    audit_header_fields,
    audit_header_parts,
    truncate_seconds,
    utc_day_of_timestamp,
)
from logtrail.functions.tokens import first_token_value, kv, line_text, split_tokens, token
from logtrail.operators.rows import as_generated
from logtrail.operators.timelines import host_of_line

UNSET_ID = "4294967295"


def audit_records(lines: DataFrame) -> DataFrame:
    """Add ``line``, ``tokens``, ``node`` and ``type`` to a table of raw lines.

    The line is split once; the parsed columns come out of a generator so
    that later filters on them do not repeat the split.
    """
    tokens = (lines.withColumn("line", line_text("value"))
              .withColumn("tokens", split_tokens("line")))
    return as_generated(tokens.withColumn("node", kv(token("tokens", 0)))
                        .withColumn("type", kv(token("tokens", 1))), ["line", "tokens", "node", "type"])


def may_lack_type(value: str = "value") -> Column:
    """A cheap test on the raw line that every line without a type meets, and few others do."""
    return ~F.coalesce(F.col(value).rlike(r"\A[^ ]* [^ =]*=[^ =\r]"), F.lit(False))


def audit_event_time(records: DataFrame) -> DataFrame:
    """Add ``key_time``, ``epoch_sec``, ``epoch_ms`` and ``serial`` from token 2.

    All four are null when the header is not exactly ``msg=audit(S.MMM:N):``;
    the row is kept.  Event order elsewhere means ``epoch_ms`` then ``serial``.
    """
    fields = records.withColumn("_hdr", audit_header_fields(token("tokens", 2)))
    return fields.withColumns(audit_header_parts(F.col("_hdr"))).drop("_hdr")


def audit_event_time_compat(records: DataFrame) -> DataFrame:
    """Add ``key_time_compat``: the legacy loader's length-dependent epoch cut."""
    return records.withColumn(
        "key_time_compat", audit_header_compat_key(token("tokens", 0), token("tokens", 2)))


def parse_audit(lines: DataFrame) -> DataFrame:
    """Records with tokens, host, type and event time."""
    return audit_event_time(audit_records(lines))


def audit_line_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct line value: its first receipt plus the copy count.

    The earliest ``line_id`` wins.  The aggregation combines map-side, so a
    line shipped very many times costs one small partial row per task.
    """
    first = F.min(F.struct("line_id", "file", "received_at")).alias("first")
    return (lines.groupBy("value")
            .agg(first, F.count(F.lit(1)).alias("copies"))
            .select("first.line_id", "first.file", "first.received_at", "value", "copies"))


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Values shipped two or more times, with the first and last receipt."""
    return (lines.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("line_id").alias("first_line_id"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .filter(F.col("copies") >= 2))


def top_hosts_by_lines(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` hosts by shipped lines, ranked with ties broken by name.

    Counting is a partial aggregation; only one row per host reaches the
    final ordering, so the global sort is over hosts, not lines.
    """
    counts = (records.filter(F.col("node").isNotNull())
              .groupBy("node").agg(F.count(F.lit(1)).alias("lines")))
    ranked = counts.orderBy(F.desc("lines"), F.asc("node")).limit(top)
    order = Window.orderBy(F.desc("lines"), F.asc("node"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "node", "lines")


def event_type_counts_hourly(events: DataFrame) -> DataFrame:
    """Distinct audit records per host, event type and UTC hour.  Lines are compared by a digest, so their text is not shuffled."""
    timed = events.filter(F.col("type").isNotNull() & F.col("epoch_sec").isNotNull())
    distinct = timed.select(F.unhex(F.md5("value")).alias("digest"), "node", "type", "epoch_sec").distinct()
    return (distinct.groupBy("node", "type", truncate_seconds(F.col("epoch_sec"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records")))


def late_line_report(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Lines received more than ``threshold_seconds`` after their event, per host and day."""
    delay = (F.unix_micros("received_at") - F.col("epoch_ms") * 1000) / 1e6
    late = (events.filter(F.col("epoch_ms").isNotNull())
            .withColumn("delay", delay)
            .filter(F.col("delay") > threshold_seconds))
    return (late.groupBy("node", utc_day_of_timestamp(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.max("delay").cast("double").alias("max_delay_seconds")))


def silent_host_periods(lines: DataFrame, min_seconds: int = 6 * 3600) -> DataFrame:
    """Spans of at least ``min_seconds`` in which no line of a host was received.

    The last span of a host reaches to the latest receipt in the table and has
    no ``silent_until``.  Two lines in the same slot of ``min_seconds`` are closer than that, so
    the first and last line of each host and slot are enough to find all spans.
    """
    width = min_seconds * 1_000_000
    at = F.unix_micros("received_at")
    slots = (lines.select(host_of_line().alias("node"), at.alias("at")).filter("node IS NOT NULL AND at IS NOT NULL")
             .groupBy("node", F.floor(F.col("at") / width).alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last")))
    following = F.lead("first").over(Window.partitionBy("node").orderBy("slot"))
    end = lines.agg(F.max(at)).scalar()
    spans = slots.select("node", "last", following.alias("next")).withColumn("length", F.coalesce("next", end) - F.col("last"))
    return spans.filter(F.col("length") >= width).select(
        "node", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_until"),
        (F.col("length") / 1e6).alias("silent_seconds"))


def executed_programs_per_user(events: DataFrame) -> DataFrame:
    """Programs executed per host and audit user id, from exec system calls."""
    calls = (events.filter(F.col("type") == "SYSCALL")
             .withColumn("auid", first_token_value("tokens", "auid="))
             .withColumn("exe", F.regexp_replace(first_token_value("tokens", "exe="), r'(?s)^"(.*)"\z', "$1"))
             .withColumn("ses", first_token_value("tokens", "ses="))
             .filter(F.col("auid").isNotNull() & F.col("exe").isNotNull())
             .select("value", "node", "epoch_ms", "auid", "exe", "ses").distinct())
    return (calls.groupBy("node", "auid", "exe")
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.count_distinct("ses").alias("sessions"),
                 F.timestamp_millis(F.max("epoch_ms")).alias("last_seen")))
