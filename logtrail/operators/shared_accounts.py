"""Accounts in use from several source addresses at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.operators.audit import UNSET_ID
from logtrail.operators.ordered import running_sum
from logtrail.operators.sessions import login_sessions, session_events

HOUR_MS = 3_600_000


def _field(prefix: str) -> Column:
    """What follows the prefix in the first token that begins with it, null if none does."""
    first = F.get(F.filter("tokens", lambda t: t.startswith(prefix)), 0)
    return F.substring(first, len(prefix) + 1, F.length(first))


def session_origins(events: DataFrame) -> DataFrame:
    """Each login session with its span and the ``account`` and ``address`` that opened it.

    Both come from the session's earliest USER_START line; of several at that
    instant the longest counts, then the smallest as text.
    """
    starts = session_events(events).filter((F.col("type") == "USER_START") & F.col("epoch_ms").isNotNull()
                                           & F.col("session_id").isNotNull() & (F.col("session_id") != UNSET_ID))
    account = F.regexp_replace(_field("acct="), r'(?s)\A"(.*)"\z', "$1")
    opened = starts.groupBy("node", "session_id").agg(
        F.min_by(F.struct(account.alias("account"), _field("addr=").alias("address")),
                 F.struct("epoch_ms", -F.length("value"), "value")).alias("origin"))
    spans = login_sessions(events)
    same = spans["node"].eqNullSafe(opened["node"]) & (spans["session_id"] == opened["session_id"])
    return spans.join(opened, same).select("start_ms", "end_ms", "origin.*")


def _sweep(spans: DataFrame, keys: list[str]) -> DataFrame:
    """For each instant at which a group's spans begin or end, how many are open after (``open``) and before it (``was``)."""
    marks = (spans.select(*keys, F.explode(F.array(F.struct(F.col("start_ms").alias("t"), F.lit(1).alias("d")),
                                                   F.struct(F.col("end_ms").alias("t"), F.lit(-1).alias("d")))).alias("m"))
             .groupBy(*keys, F.col("m.t").alias("t")).agg(F.sum("m.d").alias("d")))
    return running_sum(marks, keys, "t", "d", F.floor(F.col("t") / HOUR_MS), name="open").withColumn("was", F.col("open") - F.col("d"))


def shared_account_use(events: DataFrame) -> DataFrame:
    """Per account, the most source addresses it was in use from at one instant, when first, and how long it was shared.

    Sessions of one address that overlap are one use of that address, so only different
    addresses add up.  Sessions without an account or an address are left out.
    """
    sessions = session_origins(events).filter(F.col("account").isNotNull() & F.col("address").isNotNull() & (F.col("address") != "?"))
    used = _sweep(sessions, ["account", "address"])
    # An address starts to count when its first session opens and stops when its last one closes.
    edges = (used.withColumn("d", (F.col("open") > 0).cast("int") - (F.col("was") > 0).cast("int")).filter("d <> 0")
             .groupBy("account", "t").agg(F.sum("d").alias("d")))
    addresses = running_sum(edges, ["account"], "t", "d", F.floor(F.col("t") / HOUR_MS), name="open").withColumn("was", F.col("open") - F.col("d"))
    shared = F.col("t") * ((F.col("was") >= 2).cast("int") - (F.col("open") >= 2).cast("int"))
    return (addresses.groupBy("account")
            .agg(F.max(F.struct("open", (-F.col("t")).alias("minus_t"))).alias("peak"), F.sum(shared).alias("shared_ms"))
            .select("account", F.col("peak.open").cast("bigint").alias("peak_addresses"),
                    F.timestamp_millis(-F.col("peak.minus_t")).alias("peak_at"), (F.col("shared_ms") / 1000.0).cast("double").alias("shared_seconds")))
