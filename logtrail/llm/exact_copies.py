"""Exact duplicates of texts, found with Spark's own functions only.

A few texts may account for a large share of all rows.  A Misra-Gries style
sketch finds the digests that can be that frequent; their winners are counted
exactly and broadcast, so their copies are settled where they are read.  Only
the other digests go through a shuffle, where no group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrail.session import materialize

# Digests settled by broadcast at most, and counters the sketch keeps to find them.
FREQUENT_DIGESTS = 1000
SKETCH_COUNTERS = 20_000


def text_digest(text) -> F.Column:
    """SHA-256, in lowercase hex, of the text with every run of white space read as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: which row of its group of equal texts stays.

    Texts are equal when they are identical after each run of spaces, tabs and
    line breaks is replaced by one space.  A null text counts as empty.  The
    row with the smallest id stays; a null id comes last.  If that id is
    repeated with the same text, exactly one of its rows stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row.
    """
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256"),
                                   F.monotonically_increasing_id().alias("row")), "digests")
    frequent = F.broadcast(materialize(_groups(rows.join(_frequent(rows), "text_sha256")), "frequent"))
    rare = rows.join(frequent, "text_sha256", "left_anti")
    settled = rows.join(frequent, "text_sha256").unionByName(rare.join(_groups(rare), "text_sha256"))
    return settled.select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, by the rule of ``find_copies``, with their columns unchanged."""
    digest, keep, place = "__copy_digest", "__copy_keep", "__copy_place"
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256"),
                                   F.lit(0).alias("row")), "digests")
    winners = (_groups(rows.join(_frequent(rows), "text_sha256"))
               .select(F.col("text_sha256").alias(digest), F.col("first.doc_id").alias(keep), F.lit(True).alias("__copy_hit")))
    left = (docs.withColumn(digest, text_digest(text_col))
            .join(F.broadcast(materialize(winners, "frequent")), digest, "left")
            .filter(F.col("__copy_hit").isNull() | F.col(id_col).eqNullSafe(F.col(keep))))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    order = [F.col(id_col).asc_nulls_last(), *([F.to_json(F.struct(*others))] if others else [])]
    return (left.withColumn(place, F.row_number().over(Window.partitionBy(digest).orderBy(*order)))
            .filter(F.col(place) == 1).select(*(F.col(f"`{c}`") for c in docs.columns)))


def _frequent(rows: DataFrame) -> DataFrame:
    """The digests that may be frequent: no more than ``FREQUENT_DIGESTS`` rows."""
    top = F.expr(f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {SKETCH_COUNTERS})")
    found = rows.agg(top.alias("top")).select(F.explode("top").alias("t"))
    return F.broadcast(found.filter("t.count > 1").select(F.col("t.item").alias("text_sha256")))


def _groups(rows: DataFrame) -> DataFrame:
    """Exact size and first row of each group of equal texts."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    return rows.groupBy("text_sha256").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
