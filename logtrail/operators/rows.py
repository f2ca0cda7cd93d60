"""Row selection on expensive computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, evaluating the columns it reads only once.

    A plain ``filter`` on a column computed by a projection is pushed below
    that projection with the column's expression copied into the predicate,
    once per reference.  For a parsed JSON document that means parsing the
    text again for every reference.  Selecting rows with a generator (zero or
    one output row per input row) keeps the predicate above the projection,
    so each expensive column is computed once per row.
    """
    return df.withColumn("_keep", F.explode(F.when(condition, F.array(F.lit(True))))).drop("_keep")


def as_generated(df: DataFrame, derived: list[str]) -> DataFrame:
    """Re-emit the ``derived`` columns through a one-row generator.

    Later filters on these columns then stay above the generator instead of
    being pushed into the projections that compute them (which would repeat
    an expensive parse once per reference).  The other columns pass through
    untouched, so unused input columns are still pruned from the scan and
    filters on them still reach it.  Use it right after parsing.
    """
    passthrough = [c for c in df.columns if c not in derived]
    return df.select(*passthrough, F.inline(F.array(F.struct(*[F.col(c) for c in derived]))))


class MalformedInputError(ValueError):
    """Raised by :func:`reject_malformed` when errors are fatal and a row fails a check."""


def reject_malformed(df: DataFrame, checks: list[tuple[str, Column]], on_error: str = "skip",
                     suspects: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into good ones and rejects carrying the first failed check's name.

    ``checks`` is an ordered list of (reason, condition that marks a bad row).
    With ``on_error='fail'`` the first bad row raises
    :class:`MalformedInputError` (one pass that stops at the first hit);
    with ``'skip'`` both parts are returned for the caller to write.
    ``suspects`` is a cheap condition on unparsed columns that every bad row
    meets; only rows that meet it are then parsed to find the rejects.
    """
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")
    reason = None
    for name, bad in checks:
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    flagged = df.withColumn("reason", reason)
    rejects = (flagged if suspects is None else flagged.filter(suspects)).filter(F.col("reason").isNotNull())
    if on_error == "fail":
        first = rejects.select("reason").first()
        if first is not None:
            raise MalformedInputError(f"bad input row ({first['reason']})")
    return flagged.filter(F.col("reason").isNull()).drop("reason"), rejects
