"""Clusters by planes between centroids, against plain distances in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from perkline.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int"


def clusters_by_distance(rows, k, rounds):
    vectors = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    apart = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda j: (apart(v, centroids[j]), j))
    for _ in range(rounds):
        own = {j: [v for v in vectors.values() if nearest(v) == j] for j in range(len(centroids))}
        centroids = [[sum(x) // len(own[j]) for x in zip(*own[j])] if own[j] else c for j, c in enumerate(centroids)]
    return {i: (nearest(v), apart(v, centroids[nearest(v)])) for i, v in vectors.items()}, centroids


def test_clusters_equal_those_by_plain_distance(spark, tmp_path):
    pick = random.Random(3)
    # Few different values, so that many vectors lie equally far from two centroids.
    rows = [(i, [pick.choice([-0.5, 0.0, 0.51]) if p < 6 else 0.0 for p in range(64)]) for i in range(300)]
    odd = [(900, None), (901, []), (902, [0.0] * 63), (903, [None] + [0.0] * 63), (904, [math.nan] + [0.0] * 63), (905, [math.inf] + [0.0] * 63)]
    df = spark.createDataFrame([(i, v, None, 5) for i, v in rows + odd], SCHEMA)
    df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centroids = clusters_by_distance(rows, 16, 3)
    found = centroid_clusters.clustered_embeddings(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    for row in found:
        told = ",".join(map(str, centroids[row["cluster"]]))
        assert row["centroid_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert row["cluster_inertia"] == sum(d for c, d in expected.values() if c == row["cluster"])
        assert row["inertia"] == sum(d for _, d in expected.values())


def test_few_equal_or_no_vectors(spark, tmp_path):
    same = [(1, [0.25] * 64, 0, 0)] * 3 + [(2, [0.5] * 64, 0, 0)]
    found, centroids = centroid_clusters.cluster(spark.createDataFrame(same, SCHEMA))
    assert sorted(r["distance"] for r in found.collect()) == [0, 0, 0, 0] and len(centroids) == 4
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert centroid_clusters.clustered_embeddings(spark, str(tmp_path)).count() == 0
