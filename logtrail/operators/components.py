"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of the edges ``(a, b)`` with the smallest vertex of its component.

    Every round hangs a vertex's larger neighbours, then its smaller ones,
    below the smallest vertex it knows, so the edge table turns into one star
    per component while never growing.  The rounds grow with the logarithm of
    the longest path.  They end when a round changes no edge; there is no
    other limit.  Self-edges are allowed and null ends are ignored.  Returns
    ``(v, label)``.
    """
    edges = edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL")
    vertices = edges.select(F.explode(F.array("a", "b")).alias("v")).distinct()
    links = materialize(_downward(edges), "components")
    seen = _fingerprint(links)
    while seen[0]:
        links = materialize(_small_star(_large_star(links)), "components")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("a").alias("v"), F.col("b").alias("label"))
    return vertices.join(roots, "v", "left").select("v", F.coalesce("label", "v").alias("label"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return (edges.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal edge tables, whatever their row order."""
    digest = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.shiftrightunsigned(digest, 32))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a vertex below the smallest vertex it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.filter(F.col("b") > F.col("a")).join(nearest, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a vertex and its smaller neighbours below the smallest of them."""
    nearest = links.groupBy("a").agg(F.min("b").alias("least"))
    lower = (links.join(nearest, "a").filter(F.col("b") != F.col("least"))
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return lower.unionByName(nearest.select("a", F.col("least").alias("b"))).distinct()
