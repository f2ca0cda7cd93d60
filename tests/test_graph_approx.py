"""Graph reports against brute force, estimates against exact counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from logtrail.operators.models import session_clusters
from logtrail.plans import queries as Q
from tests.compare import counting_reads, data_dir


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, float(w)) for a, b, w in pairs], "a string, b string, w double")


# Made-up host graph: a chain, a cycle, a dangling host and an isolated pair.
PAIRS = [("h1", "h2", 2), ("h2", "h3", 1), ("h3", "h1", 1), ("h3", "h4", 3), ("h5", "h6", 1),
         ("h2", "h7", 1)]


# Made-up graph with more origins than one 64-bit row holds: a ring with chords and a tail.
WIDE = [(f"r{i:03}", f"r{(i * 7 + 3) % 150:03}", 1) for i in range(150)] + [(f"r{i:03}", f"r{(i + 1) % 150:03}", 1) for i in range(0, 150, 3)] + [
    ("r005", "t1", 1), ("t1", "t2", 1), ("t2", "t2", 1)]


def test_sample_is_reproducible(spark):
    base = data_dir("sf0.01")
    one = sorted(r["line_id"] for r in Q.sample_lines_per_host(spark, base).collect())
    two = sorted(r["line_id"] for r in Q.sample_lines_per_host(spark, base).repartition(3).collect())
    assert one == two and len(one) > 0


def test_session_clusters_read_the_events_once(spark):
    rows = [(f"line {i}", str(i % 40), f"h{i % 3}", "ABC"[i * i % 3], 1000 * i, i) for i in range(600)]
    events, reads = counting_reads(
        spark.createDataFrame(rows, "value string, session_id string, node string, type string, epoch_ms bigint, serial bigint"), "type")
    placed = session_clusters(events, k=3).collect()
    assert len(placed) == len({r[1:3] for r in rows}) and {r["cluster"] for r in placed} <= {0, 1, 2}
    assert reads.value == len(rows)
