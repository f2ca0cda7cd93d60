"""Secrets in texts, found with Spark's own functions only.

Three patterns report spans on their own: assignments of a password or key,
access key ids, and long hexadecimal strings.  Other strings are weak
evidence: a name or id that looks like an account, a random-looking string, an
endpoint.  One alone is mostly harmless; a random-looking string next to the
account or endpoint it opens is a credential in several parts.  These weak
parts are joined by their positions and reported only where complementary
ones stand in the same scope, a stretch of text of limited length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrail.session import materialize

# Kind: pattern, its group to measure (0: the whole match) and that group's least length.
STRONG = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "account": (r"(?i:access_?key_?id|client_?id|account|username|user|login)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}+", 0, 1),
    "random": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-z+/_-]*+[A-Z])(?=[0-9A-Z+/_-]*+[a-z])"
               r"[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])", 0, 1),
    "endpoint": (r"(?i:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|ldaps?|s?ftp)://[A-Za-z0-9.:@_-]+", 0, 1),
}
SCOPE_CHARS = 300


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """All secret spans of each row's text.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    ``(start, rank, kind, end)`` sorted by start and then by the order of the
    patterns.  Positions count code points and ``end`` is exclusive.  Matches
    of one pattern do not overlap; those of different patterns may.  A null or
    empty text has an empty array.
    """
    kinds = {**STRONG, **WEAK}
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    hits = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                                   *(_matches(text, *kinds[k][:2]).alias(k) for k in kinds)), "secrets")
    spans = None
    for rank, (kind, (_, _, least)) in enumerate(kinds.items()):
        before = Window.partitionBy("row").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
        found = (hits.select("row", F.posexplode(kind).alias("i", "m"))
                 .withColumn("end", F.sum(F.col("m.skipped") + F.col("m.length")).over(before))
                 .filter(F.col("m.measured") >= least)
                 .select("row", (F.col("end") - F.col("m.length")).alias("start"), F.lit(rank).alias("rank"),
                         F.lit(kind).alias("kind"), "end"))
        spans = found if spans is None else spans.unionByName(found)
    spans = materialize(spans, "spans")
    strong = spans.filter(F.col("kind").isin(*STRONG))
    report = (strong.unionByName(_linked(spans, scope_chars)).groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return hits.select("row", "doc_id").join(report, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _matches(text, pattern: str, group: int) -> F.Column:
    r"""Every match in order: characters skipped before it, its length, the measured group's length.

    Each match starts where the last one ended (``\G``) and takes in what it skips.
    """
    whole = F.lit(rf"\G(?s:(.*?))({pattern})")
    part = lambda i: F.transform(F.regexp_extract_all(text, whole, F.lit(i)), F.length)
    zipped = F.arrays_zip(part(1).alias("skipped"), part(2).alias("length"), part(2 + group).alias("measured"))
    return F.when(text.rlike(pattern), zipped)


def _linked(spans: DataFrame, scope_chars: int) -> DataFrame:
    """Weak parts with a complementary part at most ``scope_chars`` characters away.

    A random-looking string needs an account, an access key id or an endpoint;
    an account or endpoint needs such a string.  The distance is that between
    the end of one part and the start of the other.  These positions are joined
    by blocks of the scope's length, so a part meets only those near it.
    """
    def blocks(follows: bool, position: str, *steps: int) -> list[F.Column]:
        return [F.struct(F.lit(follows).alias("follows"), (F.floor(F.col(position) / scope_chars) + step).alias("block")) for step in steps]

    opens = spans.filter(F.col("kind") == "random").select("*", F.inline(F.array(*blocks(True, "end", 0, 1), *blocks(False, "start", -1, 0))))
    names = spans.filter(F.col("kind").isin("account", "access", "endpoint"))
    other = names.select("row", *(F.col(c).alias(f"{c}_2") for c in ("start", "rank", "kind", "end")),
                         F.inline(F.array(*blocks(True, "start", 0), *blocks(False, "end", 0))))
    distance = F.when(F.col("follows"), F.col("start_2") - F.col("end")).otherwise(F.col("start") - F.col("end_2"))
    near = opens.join(other, ["row", "follows", "block"]).filter(distance.between(0, scope_chars))
    columns = ["row", "start", "rank", "kind", "end"]
    return (near.select(*columns)
            .unionByName(near.filter("kind_2 != 'access'")
                         .select("row", *(F.col(f"{c}_2").alias(c) for c in columns[1:]))).distinct())
