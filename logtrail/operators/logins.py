"""Successful logins and the keyed login table.

A successful login is an audit record of type ``USER_LOGIN`` (ASCII case
ignored) whose line contains ``res=success``.  Its cells are read by fixed
token position: remote host (11), address (12), user (15), plus the host.
The keyed table holds one row per ``node|type|second``; repeated writes to a
key keep the latest login by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.functions.tokens import kv, token

FAMILY = "log"
CELLS = ["from", "username", "ip", "hostname"]

# Token positions of the login cells in a USER_LOGIN record.
FROM_TOKEN, IP_TOKEN, USERNAME_TOKEN = 11, 12, 15


def ascii_upper(col):
    return F.translate(col, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def ascii_lower(col):
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def login_lines(lines: DataFrame, result: str = "success") -> DataFrame:
    """Raw lines that can be logins with this result, found before anything is parsed."""
    return lines.filter(F.col("value").contains(f"res={result}") & F.col("value").rlike("(?i)user_login"))


def successful_logins(records: DataFrame) -> DataFrame:
    """Records of successful user logins; the cheap substring test runs first."""
    return records.filter(F.col("line").contains("res=success")
                          & (ascii_upper(F.col("type")) == "USER_LOGIN"))


def failed_logins(records: DataFrame) -> DataFrame:
    """Records of failed user logins (``res=failed``, exact case)."""
    return records.filter(F.col("line").contains("res=failed")
                          & (ascii_upper(F.col("type")) == "USER_LOGIN"))


def login_attributes(logins: DataFrame) -> DataFrame:
    """Add ``from``, ``ip``, ``username`` and ``hostname`` by token position.

    Shifted lines give shifted values; quotes and case are kept; a missing
    token gives null.
    """
    return logins.withColumns({
        "from": kv(token("tokens", FROM_TOKEN)),
        "username": kv(token("tokens", USERNAME_TOKEN)),
        "ip": kv(token("tokens", IP_TOKEN)),
        "hostname": F.col("node"),
    })


def row_key(key_time: str = "key_time"):
    """``node|type|time`` with the type as written."""
    return F.concat(F.col("node"), F.lit("|"), F.col("type"), F.lit("|"), F.col(key_time))


def login_row_keys(logins: DataFrame) -> DataFrame:
    """Logins with a host and an event time, keyed ``node|type|epoch seconds``."""
    keyed = logins.filter(F.col("node").isNotNull() & F.col("epoch_sec").isNotNull())
    return keyed.withColumn("row_key", row_key())


def login_row_keys_compat(logins: DataFrame) -> DataFrame:
    """Logins keyed with the legacy length-dependent epoch cut; failed cuts dropped."""
    keyed = logins.filter(F.col("node").isNotNull() & F.col("epoch_sec").isNotNull()
                          & F.col("key_time_compat").isNotNull())
    return keyed.withColumn("row_key", row_key("key_time_compat"))


def loadable(keyed: DataFrame) -> DataFrame:
    """Keyed logins whose from, username and ip cells all have a value."""
    return keyed.filter(F.col("from").isNotNull() & F.col("username").isNotNull()
                        & F.col("ip").isNotNull())


def login_rejects(logins: DataFrame) -> DataFrame:
    """Successful logins that cannot be loaded, with the first failing ``reason``."""
    reason = (F.when(F.col("node").isNull(), F.lit("no_node"))
              .when(F.col("epoch_sec").isNull(), F.lit("no_time"))
              .when(F.col("from").isNull(), F.lit("no_from"))
              .when(F.col("ip").isNull(), F.lit("no_ip"))
              .when(F.col("username").isNull(), F.lit("no_username")))
    return logins.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _one_per_key(keyed: DataFrame, pick) -> DataFrame:
    """One row per ``row_key`` chosen by ``pick`` (``F.max`` / ``F.min``) of event order.

    An aggregate instead of a window: rows are combined map-side before the
    shuffle, so a key written many times (or a hot host) costs one partial row
    per task and per key.
    """
    rec = F.struct("epoch_ms", "serial", *[F.col(c) for c in CELLS])
    return (keyed.groupBy("row_key").agg(pick(rec).alias("_w"))
            .select("row_key", *[F.col(f"_w.{c}").alias(c) for c in CELLS]))


def login_latest(keyed: DataFrame) -> DataFrame:
    """The keyed table as repeated writes leave it: latest login per key.

    Latest by epoch_ms, then serial, then the cells as text, so re-shipped
    copies and arrival order change nothing.
    """
    return _one_per_key(loadable(keyed), F.max)


def login_first(keyed: DataFrame) -> DataFrame:
    """Reduce-side load: the earliest login per key, its cells kept together."""
    return _one_per_key(loadable(keyed), F.min)


def login_cells(table: DataFrame) -> DataFrame:
    """Four cells of family ``log`` per keyed row."""
    cells = table.unpivot("row_key", CELLS, "qualifier", "value")
    return cells.select("row_key", F.lit(FAMILY).alias("family"), "qualifier", "value")


def login_store_current(store: DataFrame) -> DataFrame:
    """Wide current rows of an exported cell table: newest version per cell.

    Newest by ``written_at``, ties by the greater value.  One aggregation
    picks all four qualifiers, so the export is shuffled once.
    """
    log = store.filter(F.col("family") == FAMILY)
    version = F.struct("written_at", "value")

    def newest(q):
        return F.max(F.when(F.col("qualifier") == q, version)).getField("value").alias(q)

    return log.groupBy("row_key").agg(*[newest(q) for q in CELLS])


def user_store_drift(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Cells where the stored table and this run's latest login disagree."""
    both = stored.alias("s").join(incoming.alias("i"), "row_key")
    diffs = [F.struct(F.lit(q).alias("qualifier"), F.col(f"s.{q}").alias("stored"),
                      F.col(f"i.{q}").alias("incoming")) for q in CELLS]
    return (both.select("row_key", F.explode(F.array(*diffs)).alias("d"))
            .select("row_key", "d.*")
            .filter(~F.col("stored").eqNullSafe(F.col("incoming"))))


def login_store_reconciliation(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per host and day of the row keys, how many agree between the stored table and the logs.

    ``same`` and ``different`` count keys on both sides, ``not_stored`` those only in the logs (``incoming``) and
    ``only_stored`` those only in the table.  Keys without a whole second at their end have no day.
    """
    cells = F.struct(*(F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(c) for c in CELLS))
    both = stored.select("row_key", cells.alias("stored")).join(incoming.select("row_key", cells.alias("logged")), "row_key", "full")
    second = F.when(F.col("row_key").rlike(r"\|[0-9]{1,10}\z"), F.substring_index("row_key", "|", -1)).cast("bigint")
    count = lambda condition, name: F.count(F.when(condition, F.lit(1))).alias(name)
    here, there = F.col("logged").isNotNull(), F.col("stored").isNotNull()
    return (both.groupBy(F.substring_index("row_key", "|", 1).alias("node"), F.date_from_unix_date(F.floor(second / 86400).cast("int")).alias("day"))
            .agg(count(here & there & (F.col("stored") == F.col("logged")), "same"), count(here & there & (F.col("stored") != F.col("logged")), "different"),
                 count(here & ~there, "not_stored"), count(there & ~here, "only_stored")))
