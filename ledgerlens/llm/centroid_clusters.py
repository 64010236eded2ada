"""Exact integer k-means with few distance computations.

Vectors are turned into integers, so that every sum, mean and distance is exact
and the result depends neither on the order of rows nor on the cluster. The
distances of each vector to a few fixed pivots are computed once and stored
with it. In every round the centroids' distances to the same pivots are known
too, and by the triangle inequality no vector is nearer to a centroid than their
distances to any pivot differ. Only centroids that this bound leaves in the race
get their distance to the vector computed.

A round is one pass over the stored table. What leaves a task are the sums and
counts of its clusters, so neither copies of a vector nor crowded clusters
weigh on a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import written

#: Largest size of a component, with which squared distances still fit a long.
LARGEST = 1 << 27
VECTOR = "vec_id long, vector array<long>, pivot_distances array<double>"


def whole_vectors(rows: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector) of the rows whose embedding has ``dimensions`` finite
    components; each component x becomes floor(scale * x)."""
    values = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = F.forall(F.col("embedding"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return rows.where((F.size("embedding") == dimensions) & usable).select(rows["vec_id"].cast("long").alias("vec_id"), values.alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    apart = points - center
    return np.einsum("ij,ij->i", apart, apart)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1), pivots.shape[1])
            far = np.sqrt(np.stack([squared(points, p) for p in pivots], axis=1))
            ends = pa.array(np.arange(len(points) + 1, dtype="i4") * len(pivots))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, pa.array(far.ravel()))], ["vec_id", "vector", "pivot_distances"])

    return vectors.mapInArrow(rows, VECTOR)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centers: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest center of each point (of equals the first), its squared
    distance, and the number of distances computed."""
    bounds = np.zeros((len(centers), len(points)))
    for k, center in enumerate(centers):
        for pivot, far in zip(pivots, to_pivots.T):
            np.maximum(bounds[k], np.abs(far - np.sqrt(squared(center[None], pivot)[0])), out=bounds[k])
    bounds = np.square(bounds * (1 - 1e-12))  # never above the true distance, whatever the rounding
    # The most promising center first: its distance rules out most of the others.
    chosen = bounds.argmin(axis=0)
    best, computed = squared(points, centers[chosen]), len(points)
    first = chosen.copy()
    for k, center in enumerate(centers):
        left = np.flatnonzero((bounds[k] <= best) & (first != k))
        computed += len(left)
        far = squared(points[left], center)
        better = (far < best[left]) | (far == best[left]) & (k < chosen[left])
        chosen[left[better]], best[left[better]] = k, far[better]
    return chosen, best, computed


def cluster_sums(vectors: DataFrame, centers: np.ndarray, pivots: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Members and sum of the vectors of every non-empty cluster."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centers), "i8"), np.zeros(centers.shape, "i8")
        for batch in batches:
            points = matrix(batch.column(0), centers.shape[1])
            chosen = nearest(points, matrix(batch.column(1), len(pivots)), centers, pivots)[0]
            count += np.bincount(chosen, minlength=len(centers))
            for k in np.unique(chosen):
                total[k] += points[chosen == k].sum(axis=0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "members", "total"])

    parts = vectors.select("vector", "pivot_distances").mapInArrow(rows, "cluster long, members long, total array<long>")
    sums = [F.sum(F.col("total")[d].cast("decimal(38,0)")).alias(f"s{d}") for d in range(centers.shape[1])]
    return {r.cluster: (r.members, [int(r[f"s{d}"]) for d in range(centers.shape[1])]) for r in parts.groupBy("cluster").agg(F.sum("members").alias("members"), *sums).collect()}


def assigned(vectors: DataFrame, centers: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of each vector."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, best, _ = nearest(matrix(batch.column(1), centers.shape[1]), matrix(batch.column(2), len(pivots)), centers, pivots)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chosen.astype("i4")), pa.array(best)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(rows, "vec_id long, cluster int, distance long")


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """One row per usable row of ``rows`` (vec_id, embedding): vec_id, cluster,
    distance (squared, to its centroid), cluster_inertia and inertia (distances
    summed over its cluster and over all) and centroid_sha256 (of the
    centroid's components, comma-joined).

    Left out are embeddings that are null, of another length, or with a null,
    non-finite or enormous component (``LARGEST`` and more once scaled). The
    first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``; rows without an id are clustered but never start a
    cluster, unless there are no others. With fewer vectors than ``clusters``
    there are fewer clusters. Repeated rows count each time; equal distances go
    to the smaller cluster; an empty cluster keeps its centroid. The starting
    centroids are also the pivots. Other columns are ignored.
    """
    whole = whole_vectors(rows, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = whole.select(order.alias("place"), "vector").orderBy(F.asc_nulls_last("place"), "vector").limit(clusters).collect()
    if not start:
        return whole.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))))
    centers = pivots = np.array([r.vector for r in start], "i8")
    vectors = written(with_pivot_distances(whole, pivots), "pivot_table")
    for _ in range(rounds):
        moved = centers.copy()
        for k, (members, total) in cluster_sums(vectors, centers, pivots).items():
            moved[k] = [s // members for s in total]
        if (moved == centers).all():
            break  # further rounds would change nothing
        centers = moved
    found = written(assigned(vectors, centers, pivots), "assigned_vectors")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers.tolist()]
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return found.select("vec_id", "cluster", "distance", of_cluster([inertia.get(k, 0) for k in range(len(centers))]).cast("long").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(names).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of all embeddings: 8 centroids, 10 rounds."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir.rstrip('/')}/embeddings.parquet"))
