"""Clusters of vectors against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import clustering


def plain(ids: list[int], vectors: np.ndarray, k: int, rounds: int):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:k]]
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.array([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return own, distances.min(axis=1), centroids


@pytest.mark.parametrize("n, width", [(700, 2), (700, 3), (5, 2)])
def test_clusters_equal_plain_k_means(spark, monkeypatch, n, width):
    monkeypatch.setattr(clustering, "CHUNK", 100)
    random = np.random.default_rng(n + width)
    vectors = random.integers(-6, 6, (n, 7)) + random.integers(0, 4, (n, 1)) * 5
    vectors[n // 2:] = vectors[:n - n // 2]  # ties and repeated rows
    ids = [*range(n - 2), 7, 7][:n]
    rows = spark.createDataFrame(list(zip(ids, vectors.tolist())), "name long, vector array<long>").repartition(3)
    own, distance, centroids = plain(ids, vectors, 12, 4)
    expected = sorted((i, int(c), int(d), int(distance[own == c].sum()), int(distance.sum()), centroids[c].tolist())
                      for i, c, d in zip(ids, own, distance))
    found = clustering.cluster(rows, 7, k=12, rounds=4, width=width)
    assert found.columns == ["name", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_only_complete_vectors_take_part(spark, scratch_dir):
    good = [0.5] * 64
    rows = [(1, good, 3), (2, None, None), (3, [], 1), (4, good[:63], 1), (5, [None, *good[1:]], 1),
            (6, [float("nan"), *good[1:]], 1), (7, [float("-inf"), *good[1:]], 1), (8, [-0.001, *good[1:]], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = clustering.clustered_vectors(spark, scratch_dir).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in found] == [1, 8]
    assert {r["distance"] for r in found} == {0}
    assert hashlib.sha256(",".join(["-1"] + ["128"] * 63).encode()).hexdigest() == found[1]["centroid_sha256"]
    empty = spark.read.parquet(f"{scratch_dir}/embeddings.parquet").filter(F.lit(False))
    empty.write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    assert clustering.clustered_vectors(spark, f"{scratch_dir}/none").collect() == []
