"""Exact k-means over integer vectors; a tournament of bisecting planes finds the nearest centroid.

The plane halfway between two centroids tells which one is nearer: with integer vectors, the
sign of ``x · 2(c_j - c_i) - (|c_j|² - |c_i|²)`` is exact, and zero means equally far. Each vector
starts with centroid 0 as winner and meets the others in turn, so k - 1 such tests find the
nearest, the smaller number winning ties. Only the winner's distance is then computed.

Only vectors with exactly ``width`` components take part, none of them null, not finite or of
``LARGEST`` or more; beyond that, distances would not fit 64 bits. Repeated rows count
each time. With fewer vectors than clusters, there are as many clusters as vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.tables import read_table, stored

#: Components become whole multiples of 1/SCALE.
SCALE = 64
LARGEST = 1e6
BLOCK_ROWS = 20_000


@dataclass
class Planes:
    """The centroids and, for every two of them, the normal and threshold of the plane between them."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Planes:
        squares = (centroids**2).sum(axis=1)
        return cls(centroids, 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None])

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            # Vectors with the same winner so far meet the same plane.
            for holder in range(rival):
                own = np.flatnonzero(winner == holder)
                if len(own):
                    beaten = vectors[own] @ self.normals[holder, rival] > self.thresholds[holder, rival]
                    winner[own[beaten]] = rival
        return winner

    def distances(self, vectors: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        """Squared distances to the given centroids."""
        return ((vectors - self.centroids[cluster]) ** 2).sum(axis=1)


def usable(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part."""
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where((F.size("embedding") == width) & fits).select(F.col("vec_id").cast("long"), "embedding")


def whole_numbers(lists: pa.Array, width: int) -> np.ndarray:
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, width)


def first_centroids(vectors: DataFrame, k: int, width: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes with the seed."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.select(key.alias("key"), "embedding").orderBy("key", "embedding").limit(k).toArrow()
    return whole_numbers(chosen.column("embedding").combine_chunks(), width)


def moved(vectors: DataFrame, planes: Planes) -> Planes:
    """The same clusters with each centroid at its vectors' mean, rounded down; an empty one stays."""
    k, width = planes.centroids.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = whole_numbers(batch.column(0).slice(start, BLOCK_ROWS), width)
                cluster = planes.nearest(part)
                for i in range(k):
                    own = part[cluster == i]
                    sums[i, :width] += own.sum(axis=0)
                    sums[i, width] += len(own)
        cluster, place = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums.ravel())], ["cluster", "place", "total"])

    per_task = vectors.select("embedding").mapInArrow(rows, "cluster long, place long, total long")
    # One row for each component of each centroid.
    found = per_task.groupBy("cluster", "place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((k, width + 1), np.int64)
    sums[found.column("cluster").to_numpy(), found.column("place").to_numpy()] = found.column("total").to_numpy()
    size = sums[:, width:]
    return Planes.between(np.where(size > 0, sums[:, :width] // np.maximum(size, 1), planes.centroids))


def assigned(vectors: DataFrame, planes: Planes) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    width = planes.centroids.shape[1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                ids, lists = (batch.column(i).slice(start, BLOCK_ROWS) for i in (0, 1))
                part = whole_numbers(lists, width)
                cluster = planes.nearest(part)
                columns = [ids, pa.array(cluster, pa.int32()), pa.array(planes.distances(part, cluster))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(rows, "vec_id long, cluster int, distance long")


def cluster(vectors: DataFrame, k: int = 16, width: int = 64, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Every usable row's ``vec_id``, ``cluster`` and ``distance``, and the final centroids."""
    kept = usable(vectors, width)
    planes = Planes.between(first_centroids(kept, k, width, seed))
    if len(planes.centroids):
        for _ in range(rounds):
            planes = moved(kept, planes)
    return assigned(kept, planes), planes.centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all stored embeddings, with each cluster's inertia and a digest of its centroid."""
    found, centroids = cluster(read_table(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    told = [(i, ",".join(map(str, centroid))) for i, centroid in enumerate(centroids.tolist())]
    told = spark.createDataFrame(told, "cluster int, centroid string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    # Both sides have a row for each cluster at most.
    clusters = sums.join(F.broadcast(told), "cluster").withColumn("centroid_sha256", F.sha2("centroid", 256))
    return found.join(F.broadcast(clusters), "cluster").join(F.broadcast(total)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
