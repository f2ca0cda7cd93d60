"""Mix sources to target weights by entropy balancing.

Each document gets a rate at which the mix takes it.  Of all rates that meet
the targets in words, those closest to 1 in relative entropy are wanted; they
have the form ``exp(sum of one number per target)``.  The numbers solve a
convex dual problem, found by Newton's method.  Targets, numbers and the words
taken so far are tables that Spark joins and sums, however many sources there
are; only totals reach the driver.  Rates are then rounded to whole copies such
that the words taken stay at the target.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import inf, log

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrail.session import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents of one source whose copies are rounded together.
ROUNDED_TOGETHER = 2_000
WORD = r"[^\x20\x09-\x0D]+"
# Sweeps over all targets without a smaller error before they count as impossible to meet.
PATIENCE = 6


def source_targets(sizes: DataFrame, weights: Iterable[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Words to take from each source: all words shared by weight, none above ``most`` times its size.

    ``sizes`` has one row per ``source`` with its ``words``; a column ``target`` is
    added.  The weights repeat over the sources in code point order, null last.
    What a source cannot take is shared among the others by weight, until none
    is above.
    """
    order, weights = F.col("source").asc_nulls_last(), [F.lit(float(w)) for w in weights]
    dealt = materialize(sizes.repartitionByRange(order).withColumn("_part", F.spark_partition_id()), "sources")
    # A source's place is its place in its own range, after all sources of the ranges before.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    weight = F.element_at(F.array(*weights), (place % len(weights) + 1).cast("int"))
    ranked = materialize(dealt.join(before, "_part").select(*sizes.columns, weight.alias("_weight"), (F.col("words") * float(most)).alias("_limit")), "weights")
    level, met, total = 0.0, -1, ranked.agg(F.sum("words")).first()[0] or 0
    while True:
        full = F.col("_limit") <= F.col("_weight") * level
        n, taken, rest = ranked.agg(F.count_if(full), F.sum(F.when(full, F.col("_limit"))), F.sum(F.when(~full, F.col("_weight")))).first()
        if n == met or not rest:
            break
        met, level = n, (total - (taken or 0.0)) / rest
    return ranked.select(*sizes.columns, F.least("_limit", F.col("_weight") * level).alias("target"))


def balance(sizes: DataFrame, targets: dict[str, DataFrame], size_col: str = "size", most: float = MOST_COPIES,
            tolerance: float = 1e-6) -> dict[str, DataFrame]:
    """The dual solution: for each column in ``targets``, a table of its values with a ``number`` each.

    A column's targets are a table with that column and ``target``.  A row's rate
    is ``exp`` of the sum of its values' numbers, and at most ``most``.  Values
    whose target is 0 get minus infinity (rate 0).  The numbers of one column do
    not touch each other's words, so each takes its own Newton step; several
    columns take turns.  Raises ``ValueError`` for targets that cannot be met, such
    as columns that disagree on the total.
    """
    cells = materialize(sizes.groupBy(*targets).agg(F.sum(size_col).cast("double").alias("_words")), "cells")
    start = F.when(F.col("target") > 0, 0.0).otherwise(-inf)
    numbers = {c: table.select(F.col(c).alias("value"), F.col("target").cast("double").alias("target"), start.alias("number"))
               for c, table in targets.items()}
    best, waited = inf, 0
    while True:
        error = moved = 0.0
        for column in targets:
            step = materialize(_newton_step(cells, numbers, column, log(most)), "numbers")
            off, total, change = step.agg(F.sum(F.abs("gradient")), F.sum("target"),
                                          F.max(F.when(F.col("target") > 0, F.abs(F.col("after") - F.col("number"))))).first()
            error, moved = max(error, (off or 0.0) / max(1.0, total or 0.0)), max(moved, change or 0.0)
            numbers[column] = step.select("value", "target", F.col("after").alias("number"))
        best, waited = (error, 0) if error < best * 0.999 else (best, waited + 1)
        if error <= tolerance or error < 1e-3 and (waited or moved < 1e-12):
            return {c: table.select(F.col("value").alias(c), "number") for c, table in numbers.items()}
        if waited == PATIENCE or moved < 1e-12:
            raise ValueError(f"the targets cannot be met: {error:.2%} of the words stay off")


def _newton_step(cells: DataFrame, numbers: dict[str, DataFrame], column: str, bound: float) -> DataFrame:
    """One column's ``value``, ``target``, ``number``, how far the words taken are off (``gradient``), and the number ``after`` the step.

    A step can take all rates of a value past the bound, where they no longer
    change; if that is more than its target, the value goes back to the bound.
    """
    power = F.lit(0.0)
    rated = cells
    for i, (c, table) in enumerate(numbers.items()):
        rated = rated.join(table.select(F.col("value").alias(f"_v{i}"), F.col("number").alias(f"_n{i}")),
                           F.col(c).eqNullSafe(F.col(f"_v{i}")), "left")
        power = power + F.coalesce(f"_n{i}", F.lit(0.0))
    taken = (rated.select(F.col(column).alias("_value"), power.alias("_power"), (F.col("_words") * F.exp(F.least(power, F.lit(bound)))).alias("_taken"))
             .groupBy("_value").agg(F.sum("_taken").alias("_taken"), F.sum(F.when(F.col("_power") < bound + 1e-9, F.col("_taken"))).alias("_free"),
                                    F.min(F.when(F.col("_taken") > 0, F.col("_power") - bound)).alias("_excess")))
    gradient = F.coalesce("_taken", F.lit(0.0)) - F.col("target")
    step = (F.when(F.col("_free") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), gradient / F.col("_free"))))
            .when(gradient > 0, F.col("_excess")).otherwise(0.0))
    return (numbers[column].join(taken, F.col("value").eqNullSafe(F.col("_value")), "left")
            .select("value", "target", "number", gradient.alias("gradient"),
                    F.when(F.col("target") > 0, F.col("number") - step).otherwise(F.col("number")).alias("after")))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Iterable[float] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document.

    A document's size is its number of words; a null or empty text has none
    and is never taken.  Returns one row per input row: ``doc_id``, ``source``,
    ``text_hash``, ``size``, ``source_size``, ``target`` (words to take from its
    source), ``copies`` (0 to 3) and ``taken`` (``size`` times ``copies``).  A null
    source is a source of its own.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sizes = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                                    F.xxhash64(text).alias("text_hash"),
                                    F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
    targets = source_targets(totals, weights)
    numbers = balance(targets, {"source": targets}, "words")["source"].withColumnRenamed("source", "numbered")
    table = (targets.join(numbers, F.col("source").eqNullSafe(F.col("numbered")))
             .select(F.col("source").alias("name"), F.col("words").alias("source_size"), "target",
                     F.least(F.lit(float(MOST_COPIES)), F.exp("number")).alias("rate"),
                     (1 + F.floor(F.col("docs") / ROUNDED_TOGETHER)).alias("parts")))
    rated = sizes.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rated = rated.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.col("parts"))).drop("parts")
    columns = ["doc_id", "source", "text_hash", "size", "source_size", "target"]
    kinds = ", ".join(f"{c} {rated.schema[c].dataType.simpleString()}" for c in columns)
    return (rated.groupBy("source", "part")
            .applyInArrow(lambda rows: _whole_copies(rows).select([*columns, "copies"]), f"{kinds}, copies bigint")
            .withColumn("taken", F.col("size") * F.col("copies")))


def _whole_copies(rows: pa.Table) -> pa.Table:
    """Round each rate up or down so that the words taken keep up with the words due, long texts first."""
    rows = rows.take(pc.sort_indices(rows, [("size", "descending"), ("text_hash", "ascending"), ("doc_id", "ascending")]))
    due, copies = 0.0, []
    for size, rate in zip(rows["size"].to_pylist(), rows["rate"].to_pylist()):
        due += size * rate
        low = int(rate)
        take = min(MOST_COPIES, max(low, min(low + 1, int(due / size + 0.5)))) if size else 0
        due -= take * size
        copies.append(take)
    return rows.append_column("copies", pa.array(copies, pa.int64()))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Iterable[float] = WEIGHTS) -> DataFrame:
    """The mixed corpus: each document as often as planned, its columns unchanged.

    Rows that repeat both id and text are taken equally often.
    """
    plan = plan_mix(docs, id_col, text_col, source_col, weights)
    plan = (plan.groupBy(F.col("doc_id").alias("__mix_id"), F.col("text_hash").alias("__mix_hash"), F.col("source").alias("__mix_source"))
            .agg(F.max("copies").cast("int").alias("__mix_copies")).filter("__mix_copies > 0"))
    text = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return (docs.join(plan, F.col(id_col).eqNullSafe(F.col("__mix_id")) & (text == F.col("__mix_hash"))
                      & F.col(source_col).cast("string").eqNullSafe(F.col("__mix_source")))
            .withColumn("__mix_copy", F.explode(F.sequence(F.lit(1), "__mix_copies")))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
