"""Phrase mining and clustering against plain versions, the quality classifier on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from logtrail.llm import collocations as C
from logtrail.llm.centroids import LARGEST, cluster_vectors
from logtrail.llm.quality import fit_quality, score_quality

DOCS = "doc_id bigint, text string, lang string, source string"


def _phrase_counts(rows):
    """Occurrences of all phrases of up to three words, by language."""
    counts, lower = defaultdict(Counter), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def _plain_collocations(rows, top, least=10):
    out = set()
    for lang, counts in _phrase_counts(rows).items():
        known = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in known.items():
            if any(100 * b >= 50 * a and " ".join(p) in (" ".join(q[:-1]), " ".join(q[1:])) for q, b in known.items() if len(q) > len(p)):
                continue
            score, cut = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        total = sum(a for p, a in counts.items() if len(p) == 1)
        out |= {(lang, i, p.decode(), -a, l, r, total, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)}
    return out


def _texts(seed, n):
    """Made-up texts of few words, with tabs, marks, capitals and letters beyond ASCII."""
    rnd = random.Random(seed)
    words = ["in", "New", "york", "état", "a", "the", "San", "FRANCISCO", "bay", " ", "x1"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".\n", "! ", "\r\n"]
    text = lambda: "".join(rnd.choice(words[:rnd.choice([4, 11])]) + rnd.choice(gaps) for _ in range(rnd.randrange(40)))
    return [(rnd.choice(["en", "fr", None, "und", ""]), text()) for _ in range(n)] + [("en", None), (None, ""), ("xx", " \t"), ("one", "word")]


@pytest.mark.parametrize("share", [0.0, 0.3])
def test_collocations_equal_a_plain_count(spark, share):
    rows = _texts(1, 150)
    docs = spark.createDataFrame([(i, text, lang, "s") for i, (lang, text) in enumerate(rows)], DOCS)
    found = {tuple(r) for r in C.collocations(docs, top=7, sample_share=share).collect()}
    wanted = _plain_collocations([(lang if lang != "" else "(empty)", text) for lang, text in rows], 7)
    assert {(r[0] or "(empty)", *r[1:]) for r in found} == wanted and len(wanted) > 14


def test_collocations_of_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_phrases_across_the_cuts_of_a_long_text(monkeypatch):
    monkeypatch.setattr(C, "SLICE_BYTES", 64)
    rows = [("en", " ".join(text for _, text in _texts(2, 40) if text) + " " + "long" * 50 + " in the bay"), ("fr", "a b"), ("en", "")]
    batch = pa.RecordBatch.from_pydict({"lang": [r[0] for r in rows], "text": [r[1].encode() for r in rows]})
    found = defaultdict(Counter)
    for part in C._count(iter([batch]), None, None):
        for row in part.to_pylist():
            phrase, lang = row["key"].split("\t")
            if phrase:
                found[lang][tuple(phrase.split(" "))] += row["n"]
    assert found == _phrase_counts(rows)


def _plain_clusters(rows, clusters, rounds, size):
    usable = [(i, [min(LARGEST, max(-LARGEST, math.floor(1024 * x))) for x in v]) for i, v in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(usable, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in usable:
            own[nearest(v)[1]].append(v)
        for k, members in own.items():
            centres[k] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in usable]
    of = Counter()
    for _, k, distance in found:
        of[k] += distance
    return sorted((i, k, d, of[k], sum(of.values()), hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()) for i, k, d in found)


def test_clusters_equal_a_plain_version(spark):
    rnd = random.Random(5)
    rows = [(i, [rnd.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(80)]
    rows += [(3, rows[3][1]), (90, None), (91, [1.0]), (92, [1.0, None, 0.0, 0.0]), (93, [float("nan")] * 4), (94, [float("inf")] + [0.0] * 3),
             (95, [1e30, 0.0, 0.0, -1e30]), (96, [0.0] * 4), (97, [0.0] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = cluster_vectors(vectors, clusters=5, rounds=4, size=4)
    assert sorted(map(tuple, found.collect())) == _plain_clusters(rows, 5, 4, 4)


def test_fewer_vectors_than_clusters(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [2.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert {r["distance"] for r in cluster_vectors(vectors, size=2).collect()} == {0}
    assert cluster_vectors(vectors, size=3).count() == 0


def test_quality_of_texts_not_seen_in_training(spark):
    rnd = random.Random(9)
    syllables = ["ka", "to", "mi", "re", "su", "lo", "ne", "va"]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(rnd.randrange(1, 5)))
    good = lambda: " ".join(word() for _ in range(rnd.randrange(30, 80))).capitalize() + "."
    bad = [lambda: " ".join(word().upper() + "!!" for _ in range(40)), lambda: " ".join([word()] * 60), lambda: " | ".join(word() for _ in range(40))]
    rows = [(i, good() if i % 3 else bad[i // 3 % 3](), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, text, "en", "s") for i, text, _ in rows] + [(900, None, None, None), (901, "", "en", "s"), (None, rows[1][1], "en", "s")], DOCS)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 4] + [(900, None), (None, 1)], "doc_id bigint, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i] >= 0.7) == bool(q) for i, _, q in rows if i % 4 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert scores[900] == scores[901] and scores[None] >= 0.7


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "s")], DOCS)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r["score"] for r in score_quality(docs, fit_quality(docs, none)).collect()] == [0.5]
