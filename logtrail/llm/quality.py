"""Text quality by the labels of the most similar labelled texts.

A text is described by its words and by their forms: which classes of characters a word
is made of ("Word," and "WORD!!" differ, whatever the letters), and how much of
the text repeats itself.  A singular value decomposition of a bounded sample of
labelled texts turns these counts into short vectors (latent semantic
analysis).  The sample's vectors go to every task; each text is
compared with all of them, block by block, and the nearest vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.llm.hashing import LOWER_NO_MARKS, mix, text_slices, word_hashes

SAMPLE_TEXTS = 4000
WORD_TERMS = 4096
FORM_TERMS = 512
TENTHS = 11  # terms for the repeated share of a text, from 0 to 10 tenths
TERMS = WORD_TERMS + FORM_TERMS + 2 * TENTHS
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK = 512

# Letters count as A or a, digits as 0, white space inside a text as a space; bytes over 127 are parts of letters.
_FORMS = bytes(65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c > 127 else 48 if 48 <= c <= 57 else 32 if 9 <= c <= 13 else c for c in range(256))


@dataclass
class QualityModel:
    """How terms turn into vectors, and the labelled vectors with their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The share of good texts among the nearest labelled ones, from 0 to 1."""
        own = _unit(_project(*_terms(texts), self.projection))
        share = (float(self.labels.sum()) + 1) / (len(self.labels) + 2)
        out = np.full(len(own), share)
        count = min(NEIGHBOURS, len(self.labels))
        for begin in range(0, len(own) if count else 0, BLOCK):
            near = own[begin:begin + BLOCK] @ self.vectors.T
            at = np.argpartition(-near, count - 1, axis=1)[:, :count]
            weight = np.maximum(np.take_along_axis(near, at, axis=1), 0.0).astype(np.float64)
            # A text unlike all labelled ones, such as an empty text, gets their share.
            out[begin:begin + BLOCK] = ((weight * self.labels[at]).sum(axis=1) + 0.01 * share) / (weight.sum(axis=1) + 0.01)
        return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _forms(texts: Sequence[str | None]) -> list[str]:
    """Each text with its letters and digits replaced by their class and runs of equal characters by one."""
    data = b"\n".join((t or "").encode("utf-8", "surrogatepass").translate(_FORMS) for t in texts)
    raw = np.frombuffer(data, np.uint8)
    kept = np.ones(len(raw), dtype=bool)
    kept[1:] = (raw[1:] != raw[:-1]) | (raw[1:] == 10)
    return raw[kept].tobytes().decode("ascii").split("\n")


def _repeated(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Which tenth of a text's hashes have occurred in it before."""
    distinct = np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    total = np.bincount(text, minlength=texts)
    again = total - np.bincount(text[distinct], minlength=texts)
    return np.ceil((TENTHS - 1) * again / np.maximum(total, 1)).astype(np.int64)


def _terms(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms of all texts: where each text's begin, their numbers, their weights.

    Words, forms and repetition have the same total weight in a text; a text without words has no terms.
    """
    words, offsets = word_hashes(texts, LOWER_NO_MARKS)
    of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keys = [of * TERMS + (words % np.uint64(WORD_TERMS)).astype(np.int64)]
    forms, offsets = word_hashes(_forms(texts))
    keys.append(np.repeat(np.arange(len(texts)), np.diff(offsets)) * TERMS + WORD_TERMS + (forms % np.uint64(FORM_TERMS)).astype(np.int64))
    filled = np.unique(of)
    follow = of[2:] == of[:-2]
    triples = mix(mix(words[:-2] + np.uint64(1)) + words[1:-1]) * np.uint64(31) + words[2:]
    for k, tenth in enumerate((_repeated(words, of, len(texts)), _repeated(triples[follow], of[2:][follow], len(texts)))):
        keys.append(filled * TERMS + WORD_TERMS + FORM_TERMS + k * TENTHS + tenth[filled])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text, term = keys // TERMS, keys % TERMS
    group = (term >= WORD_TERMS).astype(np.int64) + (term >= WORD_TERMS + FORM_TERMS)
    weight = 1 + np.log(counts)
    norm = np.sqrt(np.bincount(text * 3 + group, weight * weight, minlength=3 * len(texts)))
    weight = (weight / norm[text * 3 + group]).astype(np.float32)
    return np.searchsorted(text, np.arange(len(texts) + 1)), term, weight


def _project(offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    out = np.zeros((len(offsets) - 1, projection.shape[1]), dtype=np.float32)
    for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        out[i] = weights[begin:end] @ projection[terms[begin:end]]
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, max_texts: int = SAMPLE_TEXTS, seed: int = 7) -> QualityModel:
    """Vectors of up to ``max_texts`` labelled texts, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with nulls are left out.
    Only a text's terms reach the driver, at most ``TERMS`` of them.  Without labelled texts every score is a half.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "quality", "text").mapInArrow(_term_rows, "doc_id string, quality int, terms binary, weights binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["terms"], r["weights"]))
    counts = np.zeros((len(rows), TERMS), dtype=np.float32)
    for i, row in enumerate(rows):
        counts[i, np.frombuffer(row["terms"], np.int16)] = np.frombuffer(row["weights"], np.float32)
    rarity = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    # The leading directions, by repeated multiplication with random ones.
    weighted = counts * rarity
    basis = np.random.default_rng(seed).normal(size=(TERMS, DIMENSIONS)).astype(np.float32)
    for _ in range(4 if len(rows) else 0):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    projection = (rarity[:, None] * basis).astype(np.float32)
    return QualityModel(projection, _unit(counts @ projection), np.array([r["quality"] for r in rows], dtype=np.float64))


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, quality = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for begin, texts in text_slices(batch.column(2)):
            end = begin + len(texts)
            offsets, terms, weights = _terms(texts)
            parts = [[x.tobytes() for x in np.split(values, offsets[1:-1])] for values in (terms.astype(np.int16), weights)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([str(i) for i in ids[begin:end]]), pa.array(quality[begin:end], pa.int32()), *(pa.array(p, pa.binary()) for p in parts)],
                names=["doc_id", "quality", "terms", "weights"])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.array(shared.value.score(texts))], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
