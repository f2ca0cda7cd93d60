"""Similar-text groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from logtrail.llm import similar_sets
from logtrail.llm.similar_sets import keep_one_per_group, similar_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def expected(rows, words, percent):
    sets = {}
    for doc, text in rows:
        sets[doc] = sets.get(doc, set()) | shingles(text, words)
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {(d, len(s), group[d]) for d, s in sets.items()}


def made_up_texts(seed):
    """Copies with more and more edits, chains, shared passages and odd rows."""
    rnd = random.Random(seed)
    word = lambda: "w%d" % rnd.randrange(5000)
    passage = [word() for _ in range(40)]
    rows, doc = [], 0
    for size in (1, 2, 3, 5, 9, 10, 11, 30, 80, 300):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            text = list(base)
            for _ in range(edits):
                text[rnd.randrange(size)] = word()
            rows.append((doc := doc + 1, " ".join(text)))
        for _ in range(4):  # every copy changes the one before it
            base[rnd.randrange(size)] = word()
            rows.append((doc := doc + 1, "\t ".join(base).upper()))
    rows += [(doc := doc + 1, " ".join(passage + [word() for _ in range(k)])) for k in range(12)]
    rows += [(901, None), (902, ""), (903, " \n\t"), (904, "é É"), (905, "É é"), (906, "x" * 3_000_000 + " a b"),
             (907, "x" * 3_000_000 + " A b"), (7, rows[6][1]), (908, "one two"), (909, "ONE\x0btwo\x0c"), (910, "one two three")]
    return rows


def test_groups_equal_all_pairs(spark):
    for seed, words, percent in ((1, 3, 90), (3, 1, 60)):
        rows = made_up_texts(seed)
        df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
        got = {tuple(r) for r in similar_groups(df, words=words, percent=percent).collect()}
        assert got == expected(rows, words, percent)


def test_many_fragments_and_small_blocks(spark, monkeypatch):
    """More than 65,536 fragments, and n-grams that most texts of every block have."""
    monkeypatch.setattr(similar_sets, "FRAGMENT_CHARS", 1)
    monkeypatch.setattr(similar_sets, "FRAGMENT_TASKS", 8)
    monkeypatch.setattr(similar_sets, "_BLOCK_TEXTS", 16)
    word = lambda i: f"{i}" + "long" * 25
    rows = [(i, " ".join([word(k) for k in range(9)] + [word(100 * (i // 3) + k) for k in range(11, 11 + i % 4)])) for i in range(90)]
    assert sum(len(text) for _, text in rows) > 80_000
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    assert {tuple(r) for r in similar_groups(df, words=2, percent=70).collect()} == expected(rows, 2, 70)


def test_one_of_each_group_stays_with_its_columns(spark):
    rows = [(1, "a b c d e f", 7), (2, "a b c d e f", 8), (3, "x y z", 9), (None, "a b c d e f", 1), (4, None, None), (5, None, 2)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    kept = keep_one_per_group(df)
    assert kept.columns == df.columns
    assert {tuple(r) for r in kept.collect()} == {r for r in rows if r[0] != 2}


def test_a_repeated_id_keeps_its_other_text(spark):
    story, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    df = spark.createDataFrame([(1, story), (2, story + " end"), (2, other), (3, None), (None, story)], "doc_id bigint, text string")
    kept = {tuple(r) for r in keep_one_per_group(df).collect()}
    assert kept == {(1, story), (2, other), (3, None), (None, story)}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert similar_groups(df).columns == ["doc_id", "n_shingles", "component_id"]
    assert similar_groups(df).count() == 0
    assert keep_one_per_group(df).count() == 0
