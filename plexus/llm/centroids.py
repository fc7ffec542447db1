"""K-means on whole numbers with a pivot table, so that results are exact and repeatable.

Every vector is turned into integers once, and its distances to a few fixed pivots are
stored beside it.  In each round, the pivots bound the distance of a vector to every
centroid from below by the triangle inequality; only centroids that the bounds leave
open get an exact distance.  Tasks send one sum per centroid and component, so a round
moves a few kilobytes however large the table is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.documents import stored

COMPONENTS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
#: Scaled components are kept within this range, which keeps squared distances in 64 bits.
LARGEST = 1 << 27


def usable(embedding: Column, components: int = COMPONENTS) -> Column:
    """Whether a vector has exactly so many components, none of them null, infinite or NaN."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(embedding) == components) & finite, F.lit(False))


def component_matrix(column: pa.Array, components: int) -> np.ndarray:
    """One row per vector of an Arrow list column."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number among equals, and its squared distance.

    ``to_pivots`` holds the distance of each vector to each pivot.
    """
    between = np.sqrt([squared_distances(pivots, c) for c in centroids])
    least = np.stack([np.abs(to_pivots - row).max(axis=1) for row in between], axis=1)
    # Roots are rounded, so a bound gives way by a little before it may rule anything out.
    least -= 1e-9 * (1 + to_pivots.max(axis=1, keepdims=True) + between.max())
    guess = least.argmin(axis=1)
    exact = np.full(least.shape, np.iinfo(np.int64).max)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(guess == c)
        exact[rows, c] = squared_distances(vectors[rows], centroid)
    best = np.sqrt(exact.min(axis=1)) * (1 + 1e-12)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, c] <= best) & (guess != c))
        exact[rows, c] = squared_distances(vectors[rows], centroid)
    cluster = exact.argmin(axis=1)
    return cluster, exact[np.arange(len(exact)), cluster]


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``(vec_id, vector, to_pivots)``, the pivot table."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = component_matrix(batch.column("vector"), pivots.shape[1])
            far = np.sqrt(np.stack([squared_distances(x, p) for p in pivots], axis=1).astype(np.float64))
            ends = pa.array(np.arange(0, far.size + 1, len(pivots), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(far.ravel()))],
                names=["vec_id", "vector", "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, vector array<int>, to_pivots array<double>")


def _sums(table: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``(cluster, place, total, n)``: component sums and sizes of the clusters around the centroids."""
    k, components = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((k, components), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = component_matrix(batch.column("vector"), components)
            cluster, _ = nearest(x, component_matrix(batch.column("to_pivots"), len(pivots)), pivots, centroids)
            for c in range(k):
                total[c] += x[cluster == c].sum(axis=0, dtype=np.int64)
            n += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k, dtype=np.int32), components)),
             pa.array(np.tile(np.arange(components, dtype=np.int32), k)),
             pa.array(total.ravel()), pa.array(np.repeat(n, components))], names=["cluster", "place", "total", "n"])

    return (table.select("vector", "to_pivots").mapInArrow(add, "cluster int, place int, total long, n long")
            .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def _assigned(table: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(component_matrix(batch.column("vector"), centroids.shape[1]),
                                        component_matrix(batch.column("to_pivots"), len(pivots)), pivots, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    return table.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3,
                    components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not carried.  Vectors of
    another length or with null, infinite or NaN components are left out.  The first
    centroids are the vectors with the least SHA-256 digests of ``seed:vec_id``.  Repeated
    rows each count and may start several equal centroids, of which the first gets all
    vectors.  With fewer vectors than ``clusters`` there are as many centroids as vectors; an
    empty table gives an empty result.  A scaled component beyond ``LARGEST`` counts as
    ``LARGEST``.  An inertia that leaves 64 bits is null.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.greatest(F.lit(-2.0 * LARGEST), F.least(F.lit(2.0 * LARGEST), SCALE * x.cast("double")))))).cast("int"))
    kept = vectors.where(usable(F.col("embedding"), components)).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(digest, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    pivots = np.array([row["vector"] for row in first], np.int64)
    table = stored(_with_pivots(kept, pivots), "pivot-table")
    centroids = pivots.copy()
    for _ in range(rounds):
        for row in _sums(table, pivots, centroids).where("n > 0").collect():
            centroids[row["cluster"], row["place"]] = row["total"] // row["n"]
    assigned = stored(_assigned(table, pivots, centroids), "assigned-vectors")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame(
        [(c, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for c, centroid in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    per_cluster = inertia.join(digests, "cluster").join(inertia.agg(F.try_sum("cluster_inertia").alias("inertia")))
    return (assigned.join(F.broadcast(per_cluster), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector in ``embeddings.parquet``."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
