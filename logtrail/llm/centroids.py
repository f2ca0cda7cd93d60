"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same result.

Vectors never leave the JVM.  Each centroid is an array literal in the query:
``zip_with`` and ``aggregate`` give a vector's distance to it, the least of all
(distance, number) pairs names the cluster, and plain column sums, combined before
they are shuffled, move the centroids.  A round sends one row per cluster to the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.session import materialize

SCALE = 1024
# Whole components stay within this bound, so that no squared distance passes 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, size: int, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors with another number of components, or with a null, NaN or infinite one, are
    left out.  Components beyond ``LARGEST`` count as that.
    """
    parts = F.col(vector_col).cast("array<double>")
    usable = (F.size(parts) == size) & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    within = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * float(scale)))
    return (vectors.filter(F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).alias("vec_id"), F.transform(parts, lambda x: F.floor(within(x)).cast("bigint")).alias("vector")))


def _literal(centroid: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{c}L' for c in centroid)})")


def _nearest(centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid nearest to ``vector``, the smaller number of equally near ones."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("vector", _literal(centroid), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids))))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3,
                    scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of every usable vector after so many rounds of moving the centroids.

    The first centroids are the vectors whose ``seed:id`` has the smallest
    SHA-256; with fewer vectors there are fewer clusters, with none no rows.  A round assigns each vector
    to the nearest centroid and moves that to the mean of its vectors,
    rounded down; a centroid without vectors stays.  Returns ``vec_id``, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all) and ``centroid_sha256``, a digest of the cluster's centroid.
    Rows that repeat an id are vectors of their own.
    """
    spark = vectors.sparkSession
    whole = materialize(whole_vectors(vectors, size, scale, id_col, vector_col), "vectors")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(r["vector"]) for r in whole.orderBy(first.asc_nulls_last(), "vector").limit(clusters).collect()]
    result = "vec_id {}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not centroids:
        return spark.createDataFrame([], result.format(whole.schema["vec_id"].dataType.simpleString()))
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(size)]
    for _ in range(rounds):
        moved = whole.select(_nearest(centroids)["cluster"].alias("cluster"), "vector").groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums)
        for row in moved.collect():
            centroids[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    assigned = materialize(whole.select("vec_id", _nearest(centroids).alias("best")).select("vec_id", "best.cluster", "best.distance"), "clusters")
    spread = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    table = spark.createDataFrame([(k, v, sum(spread.values()), digests[k]) for k, v in spread.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
