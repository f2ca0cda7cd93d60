"""Phrases whose words occur together far more often than their parts suggest.

Counting every phrase of a large corpus shuffles mostly phrases that occur
once.  Toivonen's method avoids that: a phrase can be frequent only if its
parts are, so a sample proposes which words and word pairs are frequent, and one
pass over all texts counts the proposals together with their negative border,
the phrases just beyond them whose parts are all proposed.  If something
outside the proposals turns out frequent, phrases built on it have not been
counted yet; further passes count exactly those, until nothing new is found.
The counts are exact whatever the sample holds.

What has been proposed reaches the tasks as a bitmap of fixed size.  Two phrases
can share a bit, which only means that some rare phrases are counted, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtrail.llm.hashing import mix
from logtrail.session import materialize

MAX_WORDS = 3
SAMPLE_SHARE = 0.1
# Bits of the proposals' bitmap, a multiple of the 32768 that one aggregated piece has: 16 MB.
BITMAP_BITS = 1 << 27
# Bytes of text whose phrases are counted together before they leave a task.
SLICE_BYTES = 1 << 19
NO_LANGUAGE = "und"

_BREAK, _GAP = 10, 32
_READING = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
# A phrase, a tab, and its language: one narrow key to shuffle by.
_COUNTS = "key string, n bigint"
_BASE = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The words of a stretch of text: where they lie, their hashes, and which follow each other within a piece."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=bool)
        inside[1:-1] = (raw != _BREAK) & (raw != _GAP)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.first, last = edges[::2], edges[1::2]
        # Words with one space after each, so that a phrase is one stretch of bytes.
        kept = inside[1:-1] | inside[:-2]
        self.bytes = np.where(inside[1:-1], raw, np.uint8(_GAP))[kept]
        self.length = last - self.first
        self.begin = np.cumsum(self.length + 1) - self.length - 1
        breaks = np.cumsum(raw == _BREAK, dtype=np.int32)
        self.joined = np.zeros(len(last), dtype=bool)  # to the word before
        self.joined[1:] = breaks[self.first[1:]] == breaks[last[:-1] - 1]
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        """A polynomial over each word's bytes, in steps of eight bytes."""
        out = self.length.astype(np.uint64)
        padded = np.concatenate([self.bytes, np.zeros(8, np.uint8)])
        eights = np.lib.stride_tricks.as_strided(padded, (len(self.bytes) + 1, 8), (1, 1))
        at, left, rows = self.begin, self.length, np.arange(len(out))
        while len(rows):
            chunk = eights[at].view(np.uint64)[:, 0]
            short = np.clip(8 - left, 0, 7).astype(np.uint64) * np.uint64(8)
            out[rows] = mix(out[rows] * _BASE + ((chunk << short) >> short))
            more = left > 8
            at, left, rows = at[more] + 8, left[more] - 8, rows[more]
        return out

    def text(self, last: np.ndarray, words: int) -> pa.Array:
        """The phrases of so many words that end with the given ones."""
        begin = self.begin[last - (words - 1)]
        size = self.begin[last] + self.length[last] - begin
        offsets = np.zeros(len(last) + 1, dtype=np.int32)
        np.cumsum(size, out=offsets[1:])
        taken = self.bytes[np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(last), pa.py_buffer(offsets), pa.py_buffer(taken))


def _longer(key: np.ndarray, following: np.ndarray) -> np.ndarray:
    return mix(key * _BASE + following)


def _in(bitmap: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    if bitmap is None:
        return np.zeros(len(keys), dtype=bool)
    bit = keys % np.uint64(BITMAP_BITS)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _slices(langs: list[str], texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, list[str], int]]:
    """Texts joined to slices: the bytes, where each text ends, its language, and how many words were counted before.

    A text longer than a slice is cut between words, and the next slice repeats
    the last words before the cut, which phrases may reach back to.
    """
    parts, ends, own, size = [], [], [], 0
    for lang, text in zip(langs, texts):
        text = text.translate(_READING)
        if len(text) > SLICE_BYTES:
            at, stop, repeated = 0, 0, 0
            while stop < len(text):
                cut = stop + SLICE_BYTES
                stops = [p for p in (text.find(b" ", cut), text.find(b"\n", cut)) if p >= 0]
                stop = min(stops) + 1 if stops else len(text)
                yield text[at:stop], np.array([stop - at]), [lang], repeated
                at, repeated = _back(text, at, stop)
            continue
        parts.append(text)
        size += len(text) + 1
        ends.append(size)
        own.append(lang)
        if size > SLICE_BYTES:
            yield b"\n".join(parts), np.array(ends), own, 0
            parts, ends, own, size = [], [], [], 0
    if parts:
        yield b"\n".join(parts), np.array(ends), own, 0


def _back(text: bytes, begin: int, end: int) -> tuple[int, int]:
    """Where the last words before ``end`` begin that a longer phrase can reach back to, and how many they are."""
    at, words = end, 0
    while words < MAX_WORDS - 1:
        while at > begin and text[at - 1] in (_BREAK, _GAP):
            at -= 1
        if at == begin:
            break
        at = max(text.rfind(b" ", begin, at), text.rfind(b"\n", begin, at), begin - 1) + 1
        words += 1
    return at, words


def _language_keys(langs: list[str]) -> np.ndarray:
    return np.array([_Words(b"x" + lang.encode().hex().encode()).hash[0] for lang in langs], dtype=np.uint64)


def _count(batches: Iterator[pa.RecordBatch], now: Broadcast | None, before: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Phrases with their numbers of occurrences, slice by slice.

    Words are counted in the first pass over all texts (no ``before``).  A longer phrase is
    counted if both its parts that are one word shorter are in ``now``, unless they were both in ``before``,
    that is, counted then.  Without ``now`` everything is counted.  The number of all words has the phrase ''.
    """
    new, old = (b and np.frombuffer(b.value, np.uint8) for b in (now, before))
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for data, ends, own, repeated in _slices(langs, texts):
            words = _Words(data)
            if not len(words.hash):
                continue
            kinds = {lang: i for i, lang in enumerate(dict.fromkeys(own))}
            names, numbers = list(kinds), np.array([kinds[lang] for lang in own])
            of_word = numbers[np.searchsorted(ends, words.first, side="right")]
            key = words.hash + _language_keys(names)[of_word]
            at = np.arange(len(key))
            if old is None:
                totals = np.bincount(of_word[repeated:], minlength=len(names))
                yield _rows(names, np.arange(len(names)), pa.array([""] * len(names)), totals)
                yield _distinct(words, names, of_word, key[repeated:], at[repeated:], 1)
            for size in range(2, MAX_WORDS + 1):
                # ``key[i]`` is the phrase of ``size - 1`` words that ends with word ``at[i]``.
                pairs = np.flatnonzero((at[1:] == at[:-1] + 1) & words.joined[at[1:]]) + 1
                left, right = key[pairs - 1], key[pairs]
                longer = _longer(left, words.hash[at[pairs]])
                counted = np.ones(len(pairs), dtype=bool)
                if new is not None:
                    counted = _in(new, left) & _in(new, right) & ~(_in(old, left) & _in(old, right))
                counted &= at[pairs] >= repeated
                key, at = longer, at[pairs]
                if counted.any():
                    yield _distinct(words, names, of_word, key[counted], at[counted], size)


def _distinct(words: _Words, names: list[str], of_word: np.ndarray, keys: np.ndarray, last: np.ndarray, size: int) -> pa.RecordBatch:
    """Equal phrases of a slice as one row each; ``last`` has each occurrence's last word."""
    _, first, times = np.unique(keys, return_index=True, return_counts=True)
    last = last[first]
    return _rows(names, of_word[last], words.text(last, size), times)


def _rows(names: list[str], numbers: np.ndarray, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    langs = pa.array(names, pa.string()).take(pa.array(numbers))
    return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(phrases, langs, "\t"), pa.array(times.astype(np.int64))], names=["key", "n"])


def _phrase_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase's place in the bitmap."""
    for batch in batches:
        langs, phrases = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        if not phrases:
            continue
        kinds = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        words = _Words("\n".join(phrases).encode())
        begins = np.flatnonzero(~words.joined)
        key = words.hash[begins] + _language_keys(list(kinds))[[kinds[lang] for lang in langs]]
        joined, more = np.append(words.joined, False), np.ones(len(begins), dtype=bool)
        for k in range(1, MAX_WORDS):
            at = np.minimum(begins + k, len(words.hash))
            more &= joined[at]
            key = np.where(more, _longer(key, words.hash[at - ~more]), key)
        yield pa.RecordBatch.from_arrays([pa.array((key % np.uint64(BITMAP_BITS)).astype(np.int64))], names=["bit"])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bits of all phrases, put together on the cluster in pieces of 4 kB."""
    bits = phrases.select("lang", "phrase").mapInArrow(_phrase_keys, "bit bigint")
    pieces = (bits.groupBy(F.expr("bit div 32768").alias("piece"))
              .agg(F.bitmap_construct_agg((F.col("bit") % 32768).cast("bigint")).alias("bits")))
    out = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for row in pieces.collect():  # 16 MB at most
        out[row["piece"] * 4096:(row["piece"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def frequent_phrases(docs: DataFrame, min_count: int = 10, sample_share: float = SAMPLE_SHARE,
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All phrases of up to three words that occur at least ``min_count`` times in a language's texts.

    Returns ``lang``, ``words``, ``phrase`` and ``n``, its occurrences; the row
    with 0 words has the number of all words of the language.  Texts without
    a language count as ``und``; null texts have no words.  ``sample_share``
    changes how long it takes, not what it returns.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))

    def count(of: DataFrame, now: Broadcast | None, before: Broadcast | None, least: int) -> DataFrame:
        rows = of.mapInArrow(partial(_count, now=now, before=before), _COUNTS)
        found = rows.groupBy("key").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | F.col("key").startswith("\t"))
        phrase = F.substring_index("key", "\t", 1)
        words = F.when(phrase == "", 0).otherwise(F.regexp_count(phrase, F.lit(" ")) + 1)
        return found.select(F.expr("substring(key, instr(key, '\t') + 1)").alias("lang"), words.alias("words"), phrase.alias("phrase"), "n")

    # What a phrase at the limit is expected to have in the sample, but not a single occurrence.
    proposed = count(texts.sample(sample_share, seed=1), None, None, max(2, round(min_count * sample_share)))
    bits, before, passes = _bitmap(proposed.filter(F.col("words").between(1, MAX_WORDS - 1))), None, []
    while True:
        now = spark.sparkContext.broadcast(bits.tobytes())
        found = materialize(count(texts, now, before, min_count), "phrases")
        passes.append(found)
        frequent = _bitmap(found.filter(F.col("words").between(1, MAX_WORDS - 1)))
        if not (frequent & ~bits).any():
            return reduce(DataFrame.unionByName, passes)
        bits, before = bits | frequent, now


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, inside_percent: int = 50,
                 sample_share: float = SAMPLE_SHARE, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each language by how firmly their words stick together.

    A phrase with ``a`` occurrences is cut into two parts with ``l`` and ``r``; its
    score is a million times ``a * a / (l * r)``, rounded down, for the
    cut where that is lowest.  A phrase is left out if a longer one around it has at least ``inside_percent`` of its
    occurrences.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.  Equal scores rank by ``a``, then by phrase.
    """
    counts = frequent_phrases(docs, min_count, sample_share, text_col, lang_col)
    phrases = counts.filter("words >= 2").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    joined = lambda begin, size: F.array_join(F.slice("w", begin, size), " ")
    side = lambda cut, name, begin, size: F.struct(F.lit(cut).alias("cut"), F.lit(name).alias("side"), joined(begin, size).alias("part"))
    size = F.size("w")
    sides = [side(cut, *rest) for cut in range(1, MAX_WORDS) for rest in (("l", 1, F.lit(cut)), ("r", cut + 1, F.greatest(size - cut, F.lit(0))))]
    parts = (phrases.select("lang", "phrase", "a", F.explode(F.filter(F.array(*sides), lambda s: (s["cut"] < size))).alias("s"))
             .select("lang", "phrase", "a", "s.*"))
    known = counts.filter(F.col("words").between(1, MAX_WORDS - 1)).select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    of = lambda name: F.max(F.when(F.col("side") == name, F.col("f"))).alias(name)
    cuts = parts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "cut").agg(of("l"), of("r"))
    lowest = F.min(F.struct(_score("a", "l", "r").alias("score"), "cut", "l", "r")).alias("best")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    around = (parts.filter(F.size(F.split("part", " ")) > 1).groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of many groups of phrases, then the best of these.
    some = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)))
    ranked = (some.filter(F.col("place") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top))
    totals = counts.filter("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _score(a: str, left: str, right: str) -> Column:
    """In whole numbers of up to 38 digits."""
    wide = {c: f"cast({c} as decimal(16, 0))" for c in (a, left, right)}
    return F.expr(f"cast(cast(1000000 as decimal(7, 0)) * ({wide[a]} * {wide[a]}) div ({wide[left]} * {wide[right]}) as bigint)")
