"""Exact integer k-means over vectors stored as codes of distinct subvectors.

Vectors are cut into blocks of neighbouring dimensions. A chunk of vectors keeps each block's
distinct subvectors once and a code per vector, which loses nothing. A round computes the
distance of every distinct subvector to the centroids once; a vector's distances are then sums
of looked-up numbers, and a cluster's sum of vectors follows from how often it has each code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

#: Vectors that share their dictionaries.
CHUNK = 1 << 16
#: Dimensions in a block.
WIDTH = 2
#: Vectors whose distances to all centroids are held at once.
_SLICE = 4096

Dictionaries = list[tuple[np.ndarray, np.ndarray]]


def encode(vectors: np.ndarray, width: int = WIDTH) -> Dictionaries:
    """The distinct subvectors of each block of ``width`` dimensions, and every vector's code."""
    found = []
    for at in range(0, vectors.shape[1], width):
        block = np.ascontiguousarray(vectors[:, at:at + width])
        _, first, codes = np.unique(block.view(f"V{block.itemsize * block.shape[1]}").ravel(),
                                    return_index=True, return_inverse=True)
        found.append((block[first], codes.astype(np.int32)))
    return found


def nearest(blocks: Dictionaries, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    tables, at = [], 0
    for subvectors, _ in blocks:
        tables.append(sum((subvectors[:, i, None] - centroids[:, at + i]) ** 2 for i in range(subvectors.shape[1])))
        at += subvectors.shape[1]
    rows = len(blocks[0][1])
    cluster, distance = np.empty(rows, np.int64), np.empty(rows, np.int64)
    for start in range(0, rows, _SLICE):
        total = sum(table[codes[start:start + _SLICE]] for table, (_, codes) in zip(tables, blocks))
        cluster[start:start + _SLICE] = total.argmin(axis=1)
        distance[start:start + _SLICE] = total.min(axis=1)
    return cluster, distance


def cluster_sums(blocks: Dictionaries, cluster: np.ndarray, k: int) -> np.ndarray:
    """Sum of the vectors of each cluster, one row per cluster."""
    return np.concatenate([
        np.bincount(cluster * len(subvectors) + codes, minlength=k * len(subvectors)).reshape(k, -1) @ subvectors
        for subvectors, codes in blocks], axis=1)


def _chunks(vectors: DataFrame, dimensions: int, width: int) -> DataFrame:
    """(ids, subvectors, codes): chunks of vectors, one row each, with their blocks one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            blocks = encode(table["vector"].chunk(0).flatten().to_numpy().reshape(-1, dimensions), width)
            lists = [table[0].chunk(0), pa.array([s.ravel() for s, _ in blocks]), pa.array([c for _, c in blocks])]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists], ["ids", "subvectors", "codes"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= CHUNK:
                yield chunk(waiting)
                waiting = []
        if any(b.num_rows for b in waiting):
            yield chunk(waiting)

    return vectors.mapInArrow(run, f"ids array<{vectors.schema[0].dataType.simpleString()}>, "
                                   "subvectors array<array<long>>, codes array<array<int>>")


def _blocks(batch: pa.RecordBatch, row: int, dimensions: int, width: int) -> Dictionaries:
    sizes = [min(width, dimensions - at) for at in range(0, dimensions, width)]
    subvectors, codes = batch["subvectors"][row].values, batch["codes"][row].values
    return [(subvectors[i].values.to_numpy().reshape(-1, size), codes[i].values.to_numpy()) for i, size in enumerate(sizes)]


def cluster(vectors: DataFrame, dimensions: int, k: int = 40, rounds: int = 5, seed: int = 2, width: int = WIDTH) -> DataFrame:
    """Assigns integer vectors to ``k`` centroids by k-means, exactly and reproducibly.

    ``vectors`` has an id and an array of ``dimensions`` integers named ``vector``; the caller
    leaves out others. The first centroids are the vectors whose ids have the smallest SHA-256
    of ``seed:id``; fewer vectors make fewer centroids. Each round replaces every non-empty
    centroid by the floor of its vectors' mean. Returns the id, ``cluster``, the squared
    ``distance``, ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all) and ``centroid``. Repeated ids are vectors of their own, and ties go to the smaller
    cluster number. Squared distances must fit in 64 bits. No vectors give no rows.
    """
    name = vectors.columns[0]
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(name).cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), dimensions)
    chunks = saved(_chunks(vectors, dimensions, width), "vector-chunks", "zstd")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                blocks = _blocks(batch, row, dimensions, width)
                own, _ = nearest(blocks, centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(np.bincount(own, minlength=len(centroids))),
                     pa.array(list(cluster_sums(blocks, own, len(centroids))))], ["cluster", "n", "sums"])

    for _ in range(rounds if len(first) else 0):
        # One row per centroid comes back, whatever the number of vectors.
        found = (chunks.mapInArrow(sums, "cluster int, n long, sums array<long>").groupBy("cluster")
                 .agg(F.sum("n").alias("n"), *(F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(dimensions)))
                 .filter("n > 0").collect())
        centroids = centroids.copy()
        for r in found:
            centroids[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(dimensions)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, distance = nearest(_blocks(batch, row, dimensions, width), centroids)
                yield pa.RecordBatch.from_arrays([batch["ids"][row].values, pa.array(own.astype(np.int32)), pa.array(distance)],
                                                 [name, "cluster", "distance"])

    assigned = saved(chunks.mapInArrow(
        assign, f"`{name}` {vectors.schema[0].dataType.simpleString()}, cluster int, distance long"), "assigned")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    final = vectors.sparkSession.createDataFrame(
        [(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    # At most ``k`` rows, so every task gets them all.
    per_cluster = inertia.join(final, "cluster").crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        name, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All complete vectors of ``embeddings`` in 40 clusters, in steps of 1/256 per component."""
    usable = (F.size("embedding") == 64) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return cluster(vectors, 64).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
