"""JSON syslog envelopes: validation, flat documents, dates and syslog reports.

A forwarder wraps each syslog message in ``{"message", "extraData": {ciid,
item, hostname, delivery, vdc}}``.  Well-formed envelopes become flat
documents of seven strings (the six fields plus an ISO timestamp read from the
message); the others are set aside with a reason.  Every step is a per-row
projection except the reports, which are grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.functions.json import ENVELOPE_LEAVES, classify
from logtrail.functions.times import (
    SYSLOG_DATE,
    syslog_epoch_seconds,
    syslog_timestamp,
    syslog_timestamp_compat,
    utc_day_of_timestamp,
)
from logtrail.operators.logins import ascii_lower
from logtrail.operators.ordered import with_latest_before
from logtrail.operators.rows import keep_where
from logtrail.session import materialize

FIELDS = list(ENVELOPE_LEAVES)
DOCUMENT_FIELDS = ["message", "ciid", "item", "hostname", "delivery", "timestamp", "vdc"]
DEFAULT_YEAR = 2026


def classify_envelopes(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null when well formed) and the six decoded fields."""
    return classify(lines)


def may_hold(text: str, value: str = "value") -> Column:
    """A cheap test on the raw line that every envelope with ``text`` in a field meets; escaped characters could spell it."""
    return F.col(value).contains(text) | F.col(value).contains("\\u")


def syslog_envelopes(lines: DataFrame) -> DataFrame:
    """Well-formed envelopes: ``received_at`` and the six strings, repeats kept."""
    classified = classify_envelopes(lines)
    return keep_where(classified, F.col("reason").isNull()).select("received_at", *FIELDS)


def syslog_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not well-formed envelopes, with the first failing reason."""
    classified = classify_envelopes(lines)
    return keep_where(classified, F.col("reason").isNotNull()).select("received_at", "value", "reason")


def syslog_flatten(envelopes: DataFrame) -> DataFrame:
    """The six fields side by side, unchanged."""
    return envelopes.select(*FIELDS)


def with_timestamp(envelopes: DataFrame, year: int = DEFAULT_YEAR, compat: bool = False) -> DataFrame:
    """Add ``timestamp``: the message date as ISO text, ``''`` when there is none.

    The default reads ``<PRI>Mmm dd HH:mm:ss`` in the given year on a 24-hour
    clock.  ``compat`` reproduces the legacy rewrite: a fixed slice read in
    1970 without seconds and with hour 12 read as 0.
    """
    ts = syslog_timestamp_compat(F.col("message")) if compat else syslog_timestamp(F.col("message"), year)
    return envelopes.withColumn("timestamp", ts)


def syslog_documents(envelopes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flat documents of seven strings, in document field order."""
    return with_timestamp(envelopes, year).select(*DOCUMENT_FIELDS)


def redelivery_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct (received_at, value) with the number of copies."""
    return lines.groupBy("received_at", "value").agg(F.count(F.lit(1)).alias("copies"))


PRIORITY = r"^<(\d{1,3})>"


def syslog_priority_counts(envelopes: DataFrame) -> DataFrame:
    """Documents per delivery, facility and severity decoded from ``<PRI>``."""
    pri = F.regexp_extract("message", PRIORITY, 1)
    with_pri = (envelopes.filter(F.col("message").rlike(PRIORITY))
                .withColumn("_pri", pri.cast("int"))
                .filter(F.col("_pri") <= 191))
    return (with_pri.groupBy("delivery", (F.col("_pri") / 8).cast("int").alias("facility"),
                             (F.col("_pri") % 8).cast("int").alias("severity"))
            .agg(F.count(F.lit(1)).alias("docs")))


def syslog_ingest_lag(envelopes: DataFrame, year: int = DEFAULT_YEAR,
                      late_seconds: int = 3600) -> DataFrame:
    """How late messages reach the forwarder, per delivery and receive day."""
    dated = (envelopes.withColumn("_event", syslog_epoch_seconds(F.col("message"), year))
             .filter(F.col("_event").isNotNull())
             .withColumn("_lag", F.unix_seconds("received_at") - F.col("_event")))
    return (dated.groupBy("delivery", utc_day_of_timestamp(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("docs"), F.max("_lag").alias("max_lag_seconds"),
                 F.count(F.when(F.col("_lag") > late_seconds, F.lit(1))).alias("late_docs")))


# The host written after the date: <PRI>Mmm dd HH:mm:ss HOST ...
MESSAGE_HOST = SYSLOG_DATE + r" ([^ ]+)"


def syslog_host_mismatch(envelopes: DataFrame) -> DataFrame:
    """Envelope host names that disagree with the host inside the message.

    Equal names, or an envelope name that is the message's short name
    followed by a domain, agree; case is compared ASCII-insensitively.
    """
    host = F.regexp_extract("message", MESSAGE_HOST, 6)
    envelope_host = ascii_lower(F.col("hostname"))
    short = ascii_lower(F.col("message_host"))
    pairs = envelopes.filter(F.col("message").rlike(MESSAGE_HOST)).withColumn("message_host", host)
    agrees = (envelope_host == short) | envelope_host.startswith(F.concat(short, F.lit(".")))
    return (pairs.filter(~agrees).groupBy("hostname", "message_host")
            .agg(F.count(F.lit(1)).alias("docs")))


def delivery_volume_daily(documents: DataFrame) -> DataFrame:
    """Documents and message characters per delivery target and message day."""
    day = F.when(F.col("timestamp") != "", F.to_date(F.substring("timestamp", 1, 10)))
    return (documents.groupBy("delivery", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("docs"), F.sum(F.length("message")).alias("bytes")))


# sudo's report after "prog[pid]: ": USER : TTY=.. ; PWD=.. ; USER=TARGET ; COMMAND=CMD
SUDO_COMMAND = r"(?s)^([^ ]+) : TTY=.*? ; PWD=.*? ; USER=([^ ]+) ; COMMAND=(.*)$"


def sudo_commands_per_user(envelopes: DataFrame) -> DataFrame:
    """Privileged commands per user and target user, with hosts and first receipt."""
    has_prefix = F.col("message").contains("]: ")
    body = F.when(has_prefix, F.expr("substring(message, instr(message, ']: ') + 3)"))
    sudo = (envelopes.filter(F.col("item") == "sudo")
            .withColumn("_body", body)
            .filter(F.col("_body").rlike(SUDO_COMMAND)))
    return (sudo.select(F.regexp_extract("_body", SUDO_COMMAND, 1).alias("user"),
                        F.regexp_extract("_body", SUDO_COMMAND, 2).alias("target"),
                        F.regexp_extract("_body", SUDO_COMMAND, 3).alias("command"),
                        "hostname", "received_at")
            .groupBy("user", "target", "command")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_distinct(ascii_lower(F.col("hostname"))).alias("hosts"),
                 F.min("received_at").alias("first_received")))


def last_root_command_before_error(envelopes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each error a host reports, with the last command someone ran there as root before it.

    Errors are messages of severity 0 to 3.  Messages without a date are left out, and a
    command in the same second as the error is not before it.
    """
    priority = F.when(F.col("message").rlike(PRIORITY), F.regexp_extract("message", PRIORITY, 1).cast("int"))
    body = F.when(F.col("message").contains("]: ") & (F.col("item") == "sudo"), F.expr("substring(message, instr(message, ']: ') + 3)"))
    part = lambda i: F.regexp_extract("body", SUDO_COMMAND, i)
    command = F.struct("second", "received_at", part(1).alias("user"), part(3).alias("command"))
    messages = (envelopes.select("received_at", "item", "message", ascii_lower(F.col("hostname")).alias("host"), body.alias("body"),
                                 syslog_epoch_seconds(F.col("message"), year).alias("second"),
                                 F.coalesce((priority <= 191) & (priority % 8 <= 3), F.lit(False)).alias("error"))
                .withColumn("command", F.when(F.col("body").rlike(SUDO_COMMAND) & (part(2) == "root"), command)))
    # Few messages are errors or commands: they are kept, so that the lines are parsed once.
    chosen = keep_where(messages, F.col("second").isNotNull() & (F.col("error") | F.col("command").isNotNull()))
    kept = materialize(chosen.select("host", "second", "error", "command", *(F.when(F.col("error"), F.col(c)).alias(c) for c in ("item", "message"))),
                       "errors-and-commands")
    found = with_latest_before(kept, ["host"], "second", "command", F.floor(F.col("second") / 3600), "latest")
    return found.filter("error").select(
        "host", F.timestamp_seconds("second").alias("error_time"), "item", "message", "latest.user", "latest.command",
        F.timestamp_seconds("latest.second").alias("command_time"), (F.col("second") - F.col("latest.second")).alias("seconds_since"))


# A run of characters other than white space with a digit in it, found from its beginning.
CHANGING_PART = r"(?<![^ \t\r\n])[^ \t\r\n0-9]*[0-9][^ \t\r\n]*"


def syslog_message_templates(lines: DataFrame) -> DataFrame:
    """Kinds of message per program, with the parts that hold digits masked as ``*``.

    A redelivered line counts once.  Lines are compared by a digest, so their
    text is not shuffled.
    """
    parsed = classify_envelopes(lines.withColumn("digest", F.unhex(F.sha2("value", 256))))
    text = F.when(F.col("message").contains(": "), F.expr("substring(message, instr(message, ': ') + 2)")).otherwise(F.col("message"))
    distinct = (keep_where(parsed, F.col("reason").isNull())
                .select("received_at", "digest", "item", F.regexp_replace(text, CHANGING_PART, "*").alias("template"),
                        ascii_lower(F.col("hostname")).alias("host")).distinct())
    return (distinct.groupBy("item", "template")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("host").alias("hosts"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")))
