"""Flat documents made from audit lines: login documents and raw-line documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOGIN_DOCUMENT_FIELDS = ["line", "node", "from", "username", "ip", "timestamp"]


def login_documents(logins: DataFrame, compat: bool = False) -> DataFrame:
    """One document per successful login with host, time and all three cells.

    ``timestamp`` is the epoch seconds text of the audit header, or with
    ``compat`` the legacy length-dependent cut (logins where the cut fails
    are absent).  Re-shipped lines give one document each.
    """
    time_col = "key_time_compat" if compat else "key_time"
    usable = logins.filter(F.col("node").isNotNull() & F.col("epoch_sec").isNotNull()
                           & F.col("from").isNotNull() & F.col("username").isNotNull()
                           & F.col("ip").isNotNull() & F.col(time_col).isNotNull())
    return usable.select("line_id", "line", "node", "from", "username", "ip",
                         F.col(time_col).alias("timestamp"))


def raw_and_login_documents(records: DataFrame, login_docs: DataFrame) -> DataFrame:
    """A raw document for every line, then a second, enriched one per login document."""
    raw = records.select("line_id", F.lit("raw").alias("kind"), "line",
                         *[F.lit(None).cast("string").alias(c) for c in LOGIN_DOCUMENT_FIELDS[1:]])
    enriched = login_docs.select("line_id", F.lit("login").alias("kind"), *LOGIN_DOCUMENT_FIELDS)
    return raw.unionByName(enriched)
