"""Audit sessions: events per ``ses=`` token, traces, spans and session reports.

A session is identified by the value of an audit ``ses=`` token.  Ids count
per host, so the host-keyed reports group by (node, session id); the trace
report keeps the legacy behaviour of grouping by the id alone.  The unset id
``4294967295`` is used by services and failed logins and can be a very large
group, which is why order-dependent work goes through ``operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.functions.tokens import first_token_value, kv
from logtrail.operators.audit import UNSET_ID, may_lack_type
from logtrail.operators.ordered import ordered_concat, running_sum, with_previous

# Width of the time buckets that split large sessions for ordered work.
BUCKET_MS = 60_000

EVENT_ORDER = ["epoch_ms", "serial", "type"]


def time_bucket(epoch_ms: str = "epoch_ms", width_ms: int = BUCKET_MS):
    return F.floor(F.col(epoch_ms) / width_ms)


def session_events(events: DataFrame) -> DataFrame:
    """One row per token containing ``ses=`` (anywhere, case-sensitive).

    ``old-ses=`` and ``processes=`` count, so a line gives zero or more rows.
    Keeps the input columns and adds ``position`` (0-based token index) and
    ``session_id`` (the token's value, null for a bare ``ses=``).
    """
    indexed = F.transform("tokens", lambda t, i: F.struct(i.alias("position"), t.alias("tok")))
    hits = F.filter(indexed, lambda s: s["tok"].contains("ses="))
    return (events.filter(F.col("line").contains("ses="))
            .withColumn("_hit", F.explode(hits))
            .withColumn("position", F.col("_hit.position").cast("int"))
            .withColumn("session_id", kv(F.col("_hit.tok")))
            .drop("_hit"))


def reject_checks() -> list:
    """The session job's checks, in order: (reason, condition of a bad record).

    ``no_type``: the type token is missing or has no value (an empty line,
    one token, ``type=``).  ``empty_session``: a token contains ``ses=`` but
    has no value.
    """
    empty_session = F.exists("tokens", lambda t: t.contains("ses=") & kv(t).isNull())
    return [("no_type", F.col("type").isNull()), ("empty_session", empty_session)]


def possible_reject(value: str = "value"):
    """A cheap test on the raw line that every line failing one of ``reject_checks`` meets."""
    return may_lack_type(value) | F.col(value).rlike(r"ses=([ =\r]|\z)")


def reject_reason():
    """Why the session job cannot process a record, or null for a good one."""
    reason = None
    for name, bad in reject_checks():
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    return reason


def session_job_rejects(records: DataFrame) -> DataFrame:
    """Records the session job cannot process, with ``reason``; good lines are absent."""
    return records.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())


def trace_events(events: DataFrame) -> DataFrame:
    """The session events that traces are made of: those with a type and a session id."""
    typed = events.filter(F.col("type").isNotNull())
    return session_events(typed).filter(F.col("session_id").isNotNull())


def session_traces(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per session id: ``events``, a space before each type, in event order.

    Order is epoch_ms, serial, type with nulls first; duplicates are kept and
    hosts sharing an id are merged.  With ``partitions`` the result comes out
    hash-partitioned by session id into that many partitions.
    """
    return join_traces(trace_events(events), partitions)


def join_traces(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """The traces made of what ``trace_events`` returned."""
    traced = ordered_concat(events, ["session_id"], EVENT_ORDER, "type", time_bucket(), sep=" ", partitions=partitions)
    return traced.select("session_id", F.concat(F.lit(" "), "text").alias("events"))


def session_traces_by_host(events: DataFrame) -> DataFrame:
    """Traces per (node, session id), unset id excluded, with ``event_count``."""
    base = trace_events(events).filter(F.col("session_id") != UNSET_ID)
    traced = ordered_concat(base, ["node", "session_id"], EVENT_ORDER, "type", time_bucket())
    return traced.select("node", "session_id", F.concat(F.lit(" "), "text").alias("events"),
                         F.col("items").alias("event_count"))


def span_events(events: DataFrame) -> DataFrame:
    """Session events of real sessions with a time, once per (line, session id)."""
    return (session_events(events)
            .filter(F.col("session_id").isNotNull() & (F.col("session_id") != UNSET_ID)
                    & F.col("epoch_ms").isNotNull())
            .select("value", "session_id", "node", "type", "epoch_ms", "serial").distinct())


def session_spans(events: DataFrame) -> DataFrame:
    """Start, end, length, line count and distinct types of every (node, session)."""
    return (span_events(events).groupBy("node", "session_id")
            .agg(F.min("epoch_ms").alias("_first"), F.max("epoch_ms").alias("_last"),
                 F.count(F.lit(1)).alias("events"), F.count_distinct("type").alias("types"))
            .select("node", "session_id",
                    F.timestamp_millis("_first").alias("first_event"),
                    F.timestamp_millis("_last").alias("last_event"),
                    ((F.col("_last") - F.col("_first")) / 1000.0).alias("duration_seconds"),
                    "events", "types"))


def session_event_transitions(events: DataFrame) -> DataFrame:
    """How often each event type directly follows another within a session."""
    ordered = with_previous(span_events(events), ["node", "session_id"], EVENT_ORDER, [],
                            time_bucket())
    pairs = ordered.filter(F.col("prev").isNotNull()).select(
        "node", "session_id", F.col("prev.type").alias("from_type"), F.col("type").alias("to_type"))
    return (pairs.groupBy("from_type", "to_type")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct(F.struct("node", "session_id")).alias("sessions")))


def session_trace_patterns(events: DataFrame) -> DataFrame:
    """How many sessions (and hosts) share each exact event-type sequence."""
    traced = ordered_concat(span_events(events), ["node", "session_id"], EVENT_ORDER, "type",
                            time_bucket(), sep=" ")
    return (traced.groupBy(F.col("text").alias("pattern"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("node").alias("hosts")))


def login_sessions(events: DataFrame) -> DataFrame:
    """Sessions opened by USER_START and closed by USER_END, per (node, session id).

    Open from the earliest USER_START to the latest USER_END (exclusive);
    sessions that do not end after they start are dropped.
    """
    marks = (session_events(events)
             .filter(F.col("session_id").isNotNull() & (F.col("session_id") != UNSET_ID)
                     & F.col("type").isin("USER_START", "USER_END"))
             .select("value", "session_id", "node", "type", "epoch_ms").distinct())
    spans = marks.groupBy("node", "session_id").agg(
        F.min(F.when(F.col("type") == "USER_START", F.col("epoch_ms"))).alias("start_ms"),
        F.max(F.when(F.col("type") == "USER_END", F.col("epoch_ms"))).alias("end_ms"))
    return spans.filter(F.col("end_ms") > F.col("start_ms"))


def concurrent_sessions_peak(events: DataFrame) -> DataFrame:
    """Per host, the most login sessions open at one instant and when first reached.

    A sweep over +1 (start) / -1 (end) marks: marks at the same instant are
    summed first, then a running sum per host gives the open count after each
    instant.
    """
    spans = login_sessions(events)
    marks = (spans.select("node", F.col("start_ms").alias("t"), F.lit(1).alias("d"))
             .unionByName(spans.select("node", F.col("end_ms").alias("t"), F.lit(-1).alias("d")))
             .groupBy("node", "t").agg(F.sum("d").alias("d")))
    running = running_sum(marks, ["node"], "t", "d", F.floor(F.col("t") / (3600 * 1000)), name="open")
    peaks = running.groupBy("node").agg(F.max(F.struct(F.col("open").alias("open"), (-F.col("t")).alias("neg_t"))).alias("best"))
    counts = spans.groupBy("node").agg(F.count(F.lit(1)).alias("sessions"))
    return (peaks.join(counts, peaks["node"].eqNullSafe(counts["node"])).drop(counts["node"])
            .select("node", F.col("best.open").cast("long").alias("peak"),
                    F.timestamp_millis(-F.col("best.neg_t")).alias("peak_at"), "sessions"))


def login_session_activity(logins: DataFrame, events: DataFrame) -> DataFrame:
    """For each login line, the session it opened and the work done in it.

    ``logins`` are loadable login records (with ``tokens``, ``node``,
    ``username``, ``epoch_ms``); their session is the first token starting
    with ``ses=``.  ``commands`` counts distinct SYSCALL lines of the same
    (node, session) and ``session_end`` is its latest USER_END.
    """
    opened = (logins.withColumn("session_id", first_token_value("tokens", "ses="))
              .select("value", "node", "session_id", "username", "epoch_ms").distinct()
              .filter(F.col("session_id").isNotNull() & (F.col("session_id") != UNSET_ID))
              .select("node", "session_id", "username",
                      F.timestamp_millis("epoch_ms").alias("login_time")))
    work = (session_events(events)
            .filter(F.col("type").isin("SYSCALL", "USER_END") & F.col("session_id").isNotNull())
            .select("value", "session_id", "node", "type", "epoch_ms").distinct()
            .groupBy("node", "session_id")
            .agg(F.count(F.when(F.col("type") == "SYSCALL", F.lit(1))).alias("commands"),
                 F.max(F.when(F.col("type") == "USER_END", F.col("epoch_ms"))).alias("_end")))
    return (opened.join(work, ["node", "session_id"], "left")
            .select("node", "session_id", "username", "login_time",
                    F.coalesce("commands", F.lit(0)).cast("long").alias("commands"),
                    F.timestamp_millis("_end").alias("session_end")))
