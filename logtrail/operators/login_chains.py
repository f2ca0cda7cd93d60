"""Where logins came from: chains of logins from host to host, followed back to their origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.operators.ordered import with_latest_before
from logtrail.session import materialize

MAX_GAP_MS = 86_400_000
LOGIN = ["node", "epoch_ms", "serial"]


def continued_logins(logins: DataFrame, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Each login with the earlier one it continues: ``login`` and ``earlier``, structs of host, time and serial.

    A login continues the same user's latest login on the host it came from, if
    that was at most ``max_gap_ms`` earlier; otherwise ``earlier`` is null.
    """
    arrival = F.struct("epoch_ms", "serial")
    login = F.struct(*LOGIN)
    none = lambda column: F.when(F.lit(False), column)
    arrivals = logins.select(F.col("node").alias("host"), "username", "epoch_ms", arrival.alias("arrival"), none(login).alias("login"))
    departures = logins.select(F.col("from").alias("host"), "username", "epoch_ms", none(arrival).alias("arrival"), login.alias("login"))
    found = with_latest_before(arrivals.unionByName(departures), ["host", "username"], "epoch_ms", "arrival",
                               F.floor(F.col("epoch_ms") / 3_600_000), "latest")
    near = F.col("latest.epoch_ms") >= F.col("epoch_ms") - max_gap_ms
    earlier = F.struct(F.col("host").alias("node"), F.col("latest.epoch_ms").alias("epoch_ms"), F.col("latest.serial").alias("serial"))
    return found.filter(F.col("login").isNotNull()).select("login", F.when(near, earlier).alias("earlier"))


def login_chain_origins(loadable_logins: DataFrame, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """The first login of the chain that each login belongs to, and how many steps back it is.

    Every login points to an earlier one of its chain.  A pass replaces each
    pointer by the pointer it leads to, which doubles its reach, so a chain of
    a million logins takes twenty passes.  Each pass is written to the shared
    folder, and logins that have reached their origin take no further part.
    """
    cells = F.max(F.struct("from", "username", "ip")).alias("cells")
    logins = materialize(loadable_logins.groupBy(*LOGIN).agg(cells).select(*LOGIN, "cells.*"), "logins")
    linked = continued_logins(logins, max_gap_ms)
    first = F.col("earlier").isNull()
    chains = materialize(linked.select("login", F.coalesce("earlier", "login").alias("target"), F.when(first, 0).otherwise(1).cast("bigint").alias("hops"),
                                       first.alias("done")), "chains")
    while not (unfinished := chains.filter("NOT done")).isEmpty():
        onward = chains.select(F.col("login").alias("target"), F.col("target").alias("next"), F.col("hops").alias("more"), F.col("done").alias("last"))
        moved = unfinished.join(onward, "target").select("login", F.col("next").alias("target"), (F.col("hops") + F.col("more")).alias("hops"),
                                                         F.col("last").alias("done"))
        chains = materialize(chains.filter("done").unionByName(moved), "chains")
    origins = logins.select(F.struct(*LOGIN).alias("target"), F.col("from").alias("origin_from"), F.col("ip").alias("origin_ip"))
    users = logins.select(F.struct(*LOGIN).alias("login"), "username")
    return (chains.join(origins, "target").join(users, "login")
            .select("login.node", F.timestamp_millis("login.epoch_ms").alias("login_time"), "login.serial", "username", "hops",
                    F.col("target.node").alias("origin_node"), F.timestamp_millis("target.epoch_ms").alias("origin_time"), "origin_from", "origin_ip"))
