"""Order-dependent work split so that no single group lands in one task.

Reports such as session traces, event transitions, login bursts and
concurrency peaks need the rows of a group in event order.  A plain window or
``collect_list`` over the group key sends a whole group to one task, and a
single hot key (the unset session id, a busy bastion host) can hold a large
share of all rows.  The helpers here split every group into time buckets:
the order-dependent work runs per (group, bucket) in parallel, and only one
small summary row per bucket crosses bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_key(df: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    """Add ``_b`` and ``_k = struct(keys, _b)``.

    Struct equality treats null fields as equal, so grouping, windowing and
    joining on ``_k`` keeps null keys as their own group, and the window's
    hash partitioning on ``_k`` also serves the later join and summary.
    """
    return df.withColumn("_b", bucket).withColumn("_k", F.struct(*[F.col(c) for c in keys], F.col("_b")))


def _summary_keys(summary: DataFrame, keys: list[str]) -> DataFrame:
    return summary.select("*", *[F.col(f"_k.{c}").alias(f"_g{i}") for i, c in enumerate(keys)],
                          F.col("_k._b").alias("_sb"))


def ordered_concat(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column,
                   sep: str = " ", partitions: int | None = None) -> DataFrame:
    """Per group, ``value`` of every row in ``order`` joined by ``sep``.

    Returns ``keys``, ``text`` and ``items`` (the number of rows).  Rows are
    sorted within (group, bucket) first; the final step only orders and joins
    the per-bucket pieces.  ``bucket`` must be monotone in ``order`` (a time
    bucket of the first order column).  With ``partitions`` the final step is
    hash-partitioned into that many partitions by ``keys``, which later
    per-partition work (sorted shard files) can reuse without a shuffle.
    """
    rec = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    pieces = (df.withColumn("_b", bucket)
              .groupBy(*keys, "_b")
              .agg(F.sort_array(F.collect_list(rec)).alias("_rows"))
              .select(*keys, "_b",
                      F.array_join(F.transform("_rows", lambda r: r["_v"]), sep).alias("_piece"),
                      F.size("_rows").cast("long").alias("_n")))
    if partitions:
        pieces = pieces.repartition(partitions, *keys)
    joined = (pieces.groupBy(*keys)
              .agg(F.sort_array(F.collect_list(F.struct("_b", "_piece"))).alias("_pieces"),
                   F.sum("_n").alias("items")))
    return joined.select(*keys, F.array_join(F.transform("_pieces", lambda r: r["_piece"]), sep).alias("text"),
                         "items")


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str], bucket: Column,
                  name: str = "prev") -> DataFrame:
    """Add ``name``: a struct of ``order`` + ``carry`` of the previous row in ``order``.

    The previous row is found within (group, bucket) with a window; for the
    first row of a bucket it is the last row of the group's previous
    non-empty bucket, taken from one summary row per bucket.
    """
    rec = F.struct(*[F.col(c) for c in order + carry])
    keyed = _bucket_key(df, keys, bucket)
    local = keyed.withColumn("_prev_local", F.lag(rec).over(
        Window.partitionBy("_k").orderBy(*[F.col(c).asc_nulls_first() for c in order])))
    last = _summary_keys(local.groupBy("_k").agg(F.max(rec).alias("_last")), keys)
    groups = [f"_g{i}" for i in range(len(keys))]
    previous = last.select("_k", F.lag("_last").over(
        Window.partitionBy(*groups).orderBy(F.col("_sb").asc_nulls_first())).alias("_prev_bucket"))
    joined = local.join(previous, "_k", "left")
    return joined.withColumn(name, F.coalesce("_prev_local", "_prev_bucket")) \
        .drop("_prev_local", "_prev_bucket", "_b", "_k")


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, bucket: Column,
                name: str = "running") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including this one.

    ``order`` must be unique within a group.  Sums run within (group, bucket);
    each bucket adds the totals of the group's earlier buckets.
    """
    keyed = _bucket_key(df, keys, bucket)
    upto_row = Window.partitionBy("_k").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.withColumn("_local", F.sum(value).over(upto_row))
    totals = _summary_keys(local.groupBy("_k").agg(F.sum(value).alias("_total")), keys)
    groups = [f"_g{i}" for i in range(len(keys))]
    before = Window.partitionBy(*groups).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_k", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, "_k", "left")
    return joined.withColumn(name, F.col("_local") + F.col("_offset")).drop("_local", "_offset", "_b", "_k")


def with_latest_before(df: DataFrame, keys: list[str], time: str, candidate: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``candidate`` among the group's rows with a smaller ``time``.

    ``candidate`` is a struct that begins with the row's time, or null for rows
    that cannot be chosen; ``time`` is a whole number.  Rows of the same time do not see each
    other.  ``bucket`` must be monotone in ``time``; each bucket hands one row to the later ones.
    """
    keyed = _bucket_key(df, keys, bucket)
    earlier = Window.partitionBy("_k").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_here", F.max(candidate).over(earlier))
    best = _summary_keys(keyed.groupBy("_k").agg(F.max(candidate).alias("_best")), keys)
    groups = [f"_g{i}" for i in range(len(keys))]
    before = Window.partitionBy(*groups).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    carried = best.select("_k", F.max("_best").over(before).alias("_carried"))
    joined = local.join(carried, "_k", "left")
    return joined.withColumn(name, F.coalesce("_here", "_carried")).drop("_here", "_carried", "_b", "_k")


def with_position(df: DataFrame, keys: list[str], order: list[str], bucket: Column, name: str = "position") -> DataFrame:
    """Add ``name``: the row's number within its group, from 1, in ``order`` (nulls first).

    Rows are numbered within (bucket, group), and each bucket starts after the
    rows of the earlier ones.  ``bucket`` must be monotone in the first order column.
    The number of earlier rows comes to each bucket as a row of its own, so the
    rows are shuffled once.  They are dealt by ranges of ``bucket``: a partition of the
    result holds neighbouring buckets, which suits a table partitioned by time.
    """
    keyed = df.withColumn("_k", F.struct(bucket.alias("_b"), *keys))
    sizes = _summary_keys(keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_size")), keys)
    before = Window.partitionBy(*[f"_g{i}" for i in range(len(keys))]).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_k", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    # The groups are in ``_k``, so they need not travel twice.
    both = keyed.drop(*keys).unionByName(starts, allowMissingColumns=True).repartitionByRange("_k")
    upto_row = Window.partitionBy("_k").orderBy(F.col("_start").isNull(), *order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = both.withColumn(name, F.row_number().over(upto_row) - 1 + F.max("_start").over(upto_row))
    return numbered.filter(F.col("_start").isNull()).select(*[F.col(f"_k.{c}").alias(c) if c in keys else c for c in df.columns], name)
