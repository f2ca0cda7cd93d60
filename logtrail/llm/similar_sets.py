"""Groups of texts whose word-shingle sets overlap strongly (Jaccard similarity join).

The n-grams are ordered by their hash and this order is cut into fragments, so
each text falls apart into one short segment per fragment.  A fragment's task
sees every text's segment and keeps the n-grams that several texts have.  An
n-gram that many texts have comes once per block of texts, with their number, so
no task holds an entry for each of them.  Back with their texts, these show how large a share a text has in common with any
other at all; most texts have too little to have a partner and are settled.
The others are indexed by their rarest n-grams to find candidate pairs.  A
pair's overlap is counted in each fragment separately and summed, and pairs
that reach the threshold are links.

Groups of copies need no list of all pairs: equal sets count as one, a text
is first compared with the most typical text of each index entry, and later
only with texts outside its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.llm.hashing import shingle_sets, text_slices
from logtrail.operators.components import connected_components
from logtrail.session import materialize

# Text per fragment of the n-gram order; a fragment's segments are held by one task.
FRAGMENT_CHARS = 8_000_000
# Tasks that the fragments are dealt to; a task takes its fragments one after the other.
FRAGMENT_TASKS = 10_000
# Fragments in which the overlap of a pair is counted.
PAIR_FRAGMENTS = 8
# N-grams and texts that a task gathers into one block before it hands their segments on.
_BLOCK_GRAMS, _BLOCK_TEXTS = 1_000_000, 1 << 16
_NO_ID = -(2**63)

# Room for fragments in an n-gram's number; beyond 130 TB of text they grow.
_FRAGMENT_BITS = 24

_SEGMENTS = "fragment int, block bigint, texts binary, grams binary, several boolean"
_PROFILES = "node bigint, doc_id bigint, total int, shared int, fragment int, grams array<bigint>"


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar texts that each document belongs to.

    Two documents are linked when the intersection of their sets of distinct
    ``words``-word shingles is at least ``percent`` % of the union.  A text
    with fewer words has its whole word sequence as its only shingle; a null,
    empty or blank text has none and is linked with nothing.  Case matters for
    letters other than A-Z.

    Returns one row per input row: ``doc_id`` (a ``bigint``), ``n_shingles`` and
    ``component_id``, the smallest id reachable by links, itself included.  Rows
    with a repeated or null id take part like any other.  ``docs`` should come
    from files, which a task that is run again reads in the same order.
    N-grams are told apart by 32 bits of their hash within a fragment of some
    two million, which miscounts one n-gram in several hundred thousand pairs.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    profiles = materialize(_profiles(texts, words, percent), "profiles")
    nodes = profiles.filter("fragment = 0").select("node", "doc_id", "total", "shared")
    open_sets = profiles.filter((F.col("total") > 0) & (F.col("shared") * 100 >= F.col("total") * percent))
    members = _equal_sets(open_sets)
    links = _links(members, open_sets, percent)
    labels = connected_components(links.unionByName(members.select(F.col("node").alias("a"), F.col("set_id").alias("b"))))
    named = nodes.join(labels.withColumnRenamed("v", "node"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "label")
            .select("doc_id", F.col("total").cast("bigint").alias("n_shingles"), "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those similar to one with a smaller id, columns unchanged.

    Documents without words or without an id all stay, and so do all rows with
    a group's smallest id.  Rows that repeat an id with another text are judged
    by their own text.
    """
    number, text = F.col(id_col).cast("bigint"), F.col(text_col).cast("string")
    key = F.xxhash64(number, text)
    groups = similar_groups(docs.select(key.alias("key"), text.alias("text")), "key", "text", words, percent)
    numbers = docs.select(key.alias("key"), number.alias("number")).distinct()
    members = materialize(groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(numbers, "key"), "similar")
    first = members.groupBy("component_id").agg(F.min("number").alias("first"))
    dropped = members.join(first, "component_id").filter("first < number").select(F.col("key").alias("__similar_key"))
    return docs.join(dropped, key == F.col("__similar_key"), "left_anti")


def _profiles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Each text's number of n-grams, and those that other texts have too, if they are enough for a partner.

    An n-gram is a number that sorts rare ones first: how many texts have it
    (on a logarithmic scale), then its place in the hash order.  Texts that can
    have partners come in ``PAIR_FRAGMENTS`` rows, others in one without n-grams.
    """
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    fragments = min(1 << _FRAGMENT_BITS, 1 + chars // FRAGMENT_CHARS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets, held = TaskContext.get().partitionId() << 20, [], [], 0
        for batch in batches:
            names = batch.column(0).fill_null(_NO_ID).to_numpy()
            for begin, values in text_slices(batch.column(1)):
                for doc, found in zip(names[begin:begin + len(values)], shingle_sets(values, words)):
                    ids.append(doc)
                    sets.append(found)
                    held += len(found)
                    if held >= _BLOCK_GRAMS or len(ids) == _BLOCK_TEXTS:
                        yield _segment_rows(block, ids, sets, fragments)
                        block, ids, sets, held = block + 1, [], [], 0
        if ids:
            yield _segment_rows(block, ids, sets, fragments)

    shared = (texts.mapInArrow(cut, _SEGMENTS).repartition(min(fragments, FRAGMENT_TASKS), "fragment")
              .groupBy("fragment").applyInArrow(_shared_grams, _SEGMENTS))
    return shared.groupBy("block").applyInArrow(lambda rows: _block_profiles(rows, percent), _PROFILES)


def _segment_rows(block: int, ids: list, sets: list[np.ndarray], fragments: int) -> pa.RecordBatch:
    """A block's n-grams by fragment, and what stays with the block.

    N-grams of a single text come with that text, those of several texts come
    once, with the number of texts.  Two rows with a negative fragment, spread
    over as many groups, hold the texts' ids and sizes, and the texts behind each
    n-gram of several.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    grams = np.concatenate(sets)
    place = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
    keys = (place << np.uint64(32)) | (grams & np.uint64(0xFFFFFFFF))
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    texts_with = np.diff(first, append=len(keys)).astype(np.uint32)
    one, several = first[texts_with == 1], texts_with > 1
    counts, home = texts_with[several], -1 - block % fragments
    rows = [(home, np.array(ids, dtype=np.int64).tobytes(), sizes.tobytes(), False),
            (home, owner[np.repeat(several, texts_with)].tobytes(), counts.tobytes(), True),
            *_by_fragment(keys[one], owner[one], False), *_by_fragment(keys[first[several]], counts, True)]
    return _segment_batch([(fragment, block, *rest) for fragment, *rest in rows])


def _by_fragment(keys: np.ndarray, texts: np.ndarray, several: bool) -> Iterator[tuple]:
    place = keys >> np.uint64(32)
    bounds = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)] if len(place) else [0]
    for b, e in zip(bounds, bounds[1:]):
        yield int(place[b]), texts[b:e].tobytes(), keys[b:e].astype(np.uint32).tobytes(), several


def _segment_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                      names=["fragment", "block", "texts", "grams", "several"])


def _joined(values: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def _shared_grams(rows: pa.Table) -> pa.Table:
    """The n-grams of one fragment that more than one text has, as ranked numbers, block by block."""
    fragment = rows["fragment"][0].as_py()
    if fragment < 0:
        return rows
    texts, several, grams = rows["texts"].to_pylist(), rows["several"].to_pylist(), _joined(rows["grams"].to_pylist(), np.uint32)
    counts = np.concatenate([np.frombuffer(t, np.uint32) if many else np.ones(len(t) // 2, np.uint32) for t, many in zip(texts, several)])
    order = np.argsort(grams, kind="stable")
    sorted_grams = grams[order]
    first = np.flatnonzero(np.diff(sorted_grams, prepend=~sorted_grams[:1]))
    texts_with = np.add.reduceat(counts[order], first, dtype=np.int64)
    rarity = np.zeros(len(grams), dtype=np.int64)
    rarity[order] = np.repeat((2 * np.log2(texts_with)).astype(np.int64), np.diff(first, append=len(grams)))
    ranked = (rarity << (32 + _FRAGMENT_BITS)) | (fragment << 32) | grams.astype(np.int64)
    out, at = [], 0
    for block, own, many in zip(rows["block"].to_pylist(), texts, several):
        end = at + len(own) // (4 if many else 2)
        common = rarity[at:end] > 0
        if common.any():
            owners = b"" if many else np.frombuffer(own, np.uint16)[common].tobytes()
            out.append((fragment, block, owners, ranked[at:end][common].tobytes(), many))
        at = end
    return pa.Table.from_batches([_segment_batch(out)])


def _block_profiles(rows: pa.Table, percent: int) -> pa.Table:
    """Bring a block's shared n-grams back to their texts."""
    parts = sorted(zip(*(rows[c].to_pylist() for c in ("several", "fragment", "texts", "grams"))), key=lambda part: part[:2])
    # Each kind starts with the row that stayed with the block; n-grams of several texts come back whole and in order.
    split = next(i for i, part in enumerate(parts) if part[0])
    (_, _, ids, total), *one = parts[:split]
    (_, _, owners, counts), *several = parts[split:]
    ids, total = np.frombuffer(ids, np.int64), np.frombuffer(total, np.int64)
    owner = np.concatenate([_joined([part[2] for part in one], np.uint16), np.frombuffer(owners, np.uint16)])
    grams = np.concatenate([_joined([part[3] for part in one], np.int64),
                            np.repeat(_joined([part[3] for part in several], np.int64), np.frombuffer(counts, np.uint32))])
    shared = np.bincount(owner, minlength=len(ids))
    open_texts = (total > 0) & (shared * 100 >= total * percent)
    wanted = open_texts[owner]
    owner, grams = owner[wanted], grams[wanted]
    # One row per text, or one per text and fragment; their n-grams follow each other in that order.
    times = np.where(open_texts, PAIR_FRAGMENTS, 1)
    row_text = np.repeat(np.arange(len(ids)), times)
    first_row = np.cumsum(times) - times
    row = first_row[owner] + grams % PAIR_FRAGMENTS
    order = np.lexsort((grams, row))
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(row_text)))]).astype(np.int32)
    nodes = (rows["block"][0].as_py() << 16) + row_text
    return pa.Table.from_arrays(
        [pa.array(nodes), pa.array(ids[row_text], mask=ids[row_text] == _NO_ID), pa.array(total[row_text].astype(np.int32)),
         pa.array(shared[row_text].astype(np.int32)), pa.array((np.arange(len(row_text)) - first_row[row_text]).astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[order]))],
        names=["node", "doc_id", "total", "shared", "fragment", "grams"])


def _equal_sets(open_sets: DataFrame) -> DataFrame:
    """The texts that can have partners, each with the smallest node of an equal set."""
    digest = F.xxhash64("fragment", "grams")
    sets = materialize(open_sets.groupBy("node", "total", "shared")
                       .agg(F.bit_xor(digest).alias("x"), F.sum(F.shiftrightunsigned(digest, 24)).alias("y")), "sets")
    whole = sets.filter("shared = total")
    smallest = whole.groupBy("total", "x", "y").agg(F.min("node").alias("set_id"))
    return materialize(
        whole.join(smallest, ["total", "x", "y"]).select("node", "total", "shared", "set_id")
        .unionByName(sets.filter("shared < total").select("node", "total", "shared", F.col("node").alias("set_id"))), "members")


def _links(members: DataFrame, open_sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct sets which any chain of links connects."""
    sets = members.filter("node = set_id").select("node")
    parts = materialize(open_sets.drop("doc_id").join(sets, "node"), "parts")
    # A partner shares one of the rarest n-grams, so many of them as may be missing, plus one.
    own = F.col("total") - F.col("shared")
    spare = F.floor(F.col("total") * (100 - percent) / 100 + F.lit(1e-9)) + 1 - own
    entries = materialize(
        parts.groupBy("node", "total", "shared")
        .agg(F.array_sort(F.flatten(F.collect_list("grams"))).alias("grams"))
        .select("node", "total", own.alias("own"), F.posexplode(F.slice("grams", 1, spare.cast("int"))).alias("i", "gram"))
        .select("gram", "node", "total", (F.col("own") + F.col("i")).alias("place")), "entries")

    typical = entries.groupBy("gram").agg(F.min(F.struct("place", "node", "total")).alias("t"), F.count(F.lit(1)).alias("k"))
    near_size = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * percent
    first_pairs = (entries.join(typical.filter("k > 1"), "gram")
                   .filter((F.col("node") != F.col("t.node")) & near_size(F.col("total"), F.col("t.total")))
                   .select(F.least("node", "t.node").alias("a"), F.greatest("node", "t.node").alias("b")).distinct())
    checked = materialize(_overlaps(first_pairs, parts, percent), "pairs")
    links = checked.filter("linked").select("a", "b")

    # Texts that share an entry but are not connected yet.
    labels = connected_components(links).withColumnRenamed("v", "node")
    named = entries.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = named.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    left = named.join(mixed.select("gram"), "gram")
    right = left.select("gram", *(F.col(c).alias(f"{c}_2") for c in ("node", "total", "place", "label")))
    # At their first common entry, no more can be common than what follows it in either.
    most = F.least(F.col("total") - F.col("place"), F.col("total_2") - F.col("place_2"))
    rest = (left.join(right, (left["gram"] == right["gram"]) & (F.col("node") < F.col("node_2"))
                      & (F.col("label") != F.col("label_2"))
                      & (most * 100 >= (F.col("total") + F.col("total_2") - most) * percent))
            .select(F.col("node").alias("a"), F.col("node_2").alias("b")).distinct()
            .join(checked.select("a", "b"), ["a", "b"], "left_anti"))
    more = materialize(_overlaps(rest, parts, percent), "pairs")
    return links.unionByName(more.filter("linked").select("a", "b"))


def _overlaps(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Whether each pair reaches the threshold: overlaps counted by fragment, summed by pair."""
    one = parts.select(F.col("node").alias("a"), F.col("total").alias("total_a"), "fragment", F.col("grams").alias("grams_a"))
    two = parts.select(F.col("node").alias("b"), F.col("total").alias("total_b"), "fragment", F.col("grams").alias("grams_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(one, "a").join(two, ["b", "fragment"])
            .groupBy("a", "b").agg(F.sum(common).alias("common"), F.first("total_a").alias("n_a"), F.first("total_b").alias("n_b"))
            .select("a", "b", (F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent).alias("linked")))
