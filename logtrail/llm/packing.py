"""Pack token sequences into training sequences of fixed length with little padding.

Documents longer than a sequence are cut; what remains is a cutting-stock
problem over the histogram of piece lengths.  Column generation solves its
linear program: a knapsack recursion finds the pattern of lengths that is worth
most at the current prices, until none improves the plan.  The patterns' counts
are rounded down and the few pieces left over are placed best-fit.  Only the
histogram reaches the driver, whose size the sequence length bounds; the pieces
are numbered by length and look up their places in the pattern table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrail.llm.hashing import text_slices
from logtrail.llm.tokens import forget_words, token_ids
from logtrail.session import materialize

SEQUENCE_TOKENS = 1024
# Lengths are planned in steps of so many tokens.
LENGTH_STEP = 8
# Up to this length, as many equal pieces are planned as one as it takes to fill whole steps.
SHORT_PIECE = 64
# The plan may need this share more sequences than the linear program's lower bound.
GAP = 0.005
_RANKED_TOGETHER = 200_000
_PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Where each piece of each document goes.

    A document is its text's token ids followed by ``end_id``, so a null or
    empty text has one token.  Returns one row per piece: ``doc_id``, ``start``
    (tokens of its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (tokens before it in the sequence).  Rows with a repeated or null
    id are packed like any other.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, values in text_slices(batch.column(1)):
                rows = []
                for doc, text in zip(batch.column(0).slice(begin, len(values)).to_pylist(), values):
                    ids = token_ids(text, tokenizer_file, end_id)
                    total = len(ids) // 4
                    rows += [(doc, at, min(size, total - at), zlib.crc32(ids[4 * at:4 * (at + size)]), total)
                             for at in range(0, total, size)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        forget_words(tokenizer_file)

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = materialize(texts.mapInArrow(cut, _PIECE), "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    blocks, counts = _blocks(lengths)
    blocks = docs.sparkSession.createDataFrame(blocks, "size bigint, from bigint, to bigint, pieces bigint, steps int, block bigint")
    places = docs.sparkSession.createDataFrame(
        _places(plan_patterns(counts, size // LENGTH_STEP)),
        "steps int, first bigint, after bigint, copies bigint, sequence bigint, slot int")

    ranked = _ranked(pieces, sum(lengths.values()))
    ranked = (ranked.join(F.broadcast(blocks), (ranked["length"] == blocks["size"]) & (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to")))
              .withColumn("within", (F.col("rank") - F.col("from")) % F.col("pieces"))
              .withColumn("rank", F.col("block") + F.floor((F.col("rank") - F.col("from")) / F.col("pieces"))))
    placed = (ranked.join(F.broadcast(places), (ranked["steps"] == places["steps"]) & (F.col("rank") >= F.col("first"))
                          & (F.col("rank") < F.col("after")))
              .withColumn("nth", F.col("rank") - F.col("first"))
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("sequence") + F.col("nth") % F.col("copies")).alias("sequence_id"),
                      F.struct("slot", F.floor(F.col("nth") / F.col("copies")), "size", "block", "rank", "within").alias("order")))
    before = Window.partitionBy("sequence_id").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("order")


def sequences(docs: DataFrame, pieces: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
              size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and ``ids``, padded with ``end_id`` to ``size``.

    ``pieces`` is what ``pack_documents`` returned for these documents, whose ids are unique.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, parts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out = []
            for value, own in zip(text, parts):
                ids = np.frombuffer(token_ids(value, tokenizer_file, end_id), "<u4")
                out += [(p["sequence_id"], p["offset"], ids[p["start"]:p["start"] + p["length"]].tolist()) for p in own]
            sequence, offset, ids = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                                              pa.array(ids, pa.list_(pa.int32()))], names=["sequence_id", "offset", "ids"])

    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("parts"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    filled = (texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"])).select("text", "parts")
              .mapInArrow(fill, "sequence_id bigint, offset bigint, ids array<int>"))
    joined = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"]))
    return (filled.groupBy("sequence_id").agg(joined.alias("ids"))
            .select("sequence_id", F.concat("ids", F.array_repeat(F.lit(end_id), F.lit(size) - F.size("ids"))).alias("ids")))


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0; a frequent length is numbered in several parts."""
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 + total // _RANKED_TOGETHER)).alias("part")
    pieces = pieces.select("*", part)
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    return (pieces.withColumn("nth", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("nth")).drop("part", "nth", "before"))


def _blocks(lengths: dict[int, int]) -> tuple[list[tuple], dict[int, int]]:
    """Which numbers of each length are planned together, and how many blocks of how many steps that makes.

    Equal short pieces form blocks of whole steps, so that rounding wastes
    nothing; the few left over and longer pieces are blocks of their own.
    """
    rows, counts = [], {}
    for length, n in sorted(lengths.items()):
        together = LENGTH_STEP // gcd(LENGTH_STEP, length) if length <= SHORT_PIECE else 1
        whole = n // together * together
        for begin, end, pieces in ((0, whole, together), (whole, n, 1)):
            if end > begin:
                steps = -(-length * pieces // LENGTH_STEP)
                rows.append((length, begin, end, pieces, steps, counts.get(steps, 0)))
                counts[steps] = counts.get(steps, 0) + (end - begin) // pieces
    return rows, counts


def _places(patterns: list[tuple[dict[int, int], int]]) -> list[tuple]:
    """Which numbers of each length go to which pattern's sequences."""
    rows, taken, sequence = [], {}, 0
    for pattern, copies in patterns:
        for slot, (length, times) in enumerate(sorted(pattern.items(), reverse=True)):
            first = taken.get(length, 0)
            taken[length] = first + times * copies
            rows.append((length, first, taken[length], copies, sequence, slot))
        sequence += copies
    return rows


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({length: times}, sequences)`` that hold exactly ``counts`` pieces of each length."""
    left = {length: n for length, n in counts.items() if n}
    plan = []
    for pattern, amount in _fractional_patterns(left, capacity) if left else []:
        copies = int(min([amount + 1e-6, *(left[length] // times for length, times in pattern.items())]))
        if copies:
            plan.append((pattern, copies))
            for length, times in pattern.items():
                left[length] -= times * copies
    while any(left.values()):  # best fit: fill each sequence as far as the remaining lengths allow
        pattern, room = {}, capacity
        for length in sorted(left, reverse=True):
            times = min(left[length], room // length)
            if times:
                pattern[length] = times
                room -= times * length
        copies = min(left[length] // times for length, times in pattern.items())
        plan.append((pattern, copies))
        for length, times in pattern.items():
            left[length] -= times * copies
    return plan


def _fractional_patterns(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], float]]:
    """The cutting-stock linear program by column generation with the revised simplex method."""
    lengths = np.array(sorted(counts))
    demand = np.array([counts[k] for k in lengths], dtype=float)
    basis = np.diag((capacity // lengths).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    amounts = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        column, worth = _best_pattern(lengths, prices, capacity)
        # The optimum is at least the current value divided by the best pattern's worth.
        if worth <= 1 + GAP:
            break
        direction = inverse @ column
        ratios = np.where(direction > 1e-9, amounts / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(np.argmin(ratios))
        step = ratios[leaves]
        amounts -= step * direction
        amounts[leaves] = step
        amounts = np.maximum(amounts, 0)
        basis[:, leaves] = column
        row = inverse[leaves] / direction[leaves]
        inverse -= np.outer(direction, row)
        inverse[leaves] = row
    order = np.argsort(-amounts, kind="stable")
    return [({int(lengths[i]): int(basis[i, j]) for i in np.flatnonzero(basis[:, j])}, float(amounts[j])) for j in order]


def _best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """Unbounded knapsack: the lengths that fit into the capacity and are worth most."""
    worth = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if fitting[room]:
            values = worth[room - lengths[:fitting[room]]] + prices[:fitting[room]]
            best = int(values.argmax())
            if values[best] > worth[room] + 1e-12:
                worth[room], choice[room] = values[best], best
    column, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            column[choice[room]] += 1
            room -= lengths[choice[room]]
    return column, float(worth[capacity])
