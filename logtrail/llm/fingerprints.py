"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters gets a rolling hash.  Of each ``WINDOW``
consecutive hashes the smallest is kept, the rightmost of equal ones.  Any two
texts that share a passage of ``WINDOW + GRAM - 1`` characters therefore keep a
common hash, and the positions say where.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.llm.hashing import mix

GRAM = 20
WINDOW = 40
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _BLOCK + GRAM), _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)
_NO_ID = -(2**63)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept 32-bit hashes and their positions in code points, in order.

    A text shorter than ``gram`` counts as one gram; an empty or null text
    keeps nothing.  Long texts are hashed in blocks.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    hashes = np.concatenate([_gram_hashes(codes[at:at + _BLOCK + gram - 1], gram) for at in range(0, len(codes) - gram + 1, _BLOCK)])
    # Small hash first, then large position: the minimum is the rightmost of equal hashes.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    covered = 1
    while covered < min(window, len(hashes)):
        step = min(covered, min(window, len(hashes)) - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    kept = low[np.flatnonzero(np.diff(low, prepend=~low[:1]))]
    return (kept >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.int64)


def _gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _UP[:len(codes)], out=total[1:])
    count = len(codes) - gram + 1
    return mix((total[gram:] - total[:count]) * _DOWN[:count])


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Share of hashes in common, from 0 to 1; two empty fingerprints are alike."""
    one, two = np.unique(one), np.unique(two)
    return 2 * len(np.intersect1d(one, two, assume_unique=True)) / (len(one) + len(two)) if len(one) + len(two) else 1.0


def as_text(hashes: np.ndarray) -> str:
    """The hashes in text order, as base64 of little-endian 32-bit integers."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode("ascii")


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``hashes`` and ``positions`` of every row's whole text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [winnow(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h.astype(np.int64) for h, _ in kept], pa.list_(pa.int64())),
                 pa.array([p for _, p in kept], pa.list_(pa.int64()))], names=["doc_id", "hashes", "positions"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(read, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, hashes array<bigint>, positions array<bigint>")


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints follow a text whose last half is replaced by its successor's beginning.

    The successor is the next document by id (after the last one the first); rows
    with equal ids follow each other by text, and null ids come first.  Returns
    one row per document: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next`` and
    ``positions``, the code point at which each hash of ``fingerprint`` begins.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.lit(_NO_ID)))
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = rows.agg(F.percentile_approx("key", [i / blocks for i in range(1, blocks)], 100 * blocks)).first()[0] or []
    block = F.size(F.filter(F.array(*(F.lit(int(e)) for e in sorted(set(ends)))).cast("array<bigint>"), lambda e: e < F.col("key")))
    rows = rows.withColumn("block", block)
    # A block's last document needs the first one of the next block, which is sent to both.
    first = sorted((r[0], r[1]) for r in rows.groupBy("block").agg(F.min("key")).collect())
    heads = docs.sparkSession.createDataFrame(
        [(key, first[i - 1][0]) for i, (_, key) in enumerate(first)], "head bigint, before int")
    copies = (rows.join(F.broadcast(heads), F.col("key") == F.col("head"))
              .select("doc_id", "text", "key", F.col("before").alias("block"), F.lit(1).alias("extra")))
    dealt = (rows.select("doc_id", "text", "key", "block", F.lit(0).alias("extra")).unionByName(copies)
             .repartition(blocks, "block").sortWithinPartitions("block", "extra", "key", "text"))
    return dealt.select("doc_id", "text", "block", "extra").mapInArrow(
        _compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double, positions array<bigint>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
    held = None
    for batch in batches:
        out = []
        for doc, text, block, extra in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if held is None and extra:
                continue
            own = winnow(text)
            if held is not None and held[2] == block:
                out.append(_comparison(*held[:2], *held[3], text, own[0]))
            held = None if extra else (doc, text, block, own)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 8, kinds)], names=names)


def _comparison(doc: int | None, text: str, own: np.ndarray, positions: np.ndarray, following: str, other: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed, _ = winnow(edited)
    return (doc, len(text), hashlib.sha256(edited.encode("utf-8")).hexdigest(), as_text(own), as_text(changed),
            likeness(own, changed), likeness(own, other), positions)
