"""Groups of documents whose sets of word shingles overlap by at least a given share.

Signatures are circulant MinHash: one permutation scatters a text's shingles over a ring
of places, and a second one, shifted by one place per coordinate, supplies the values whose
minimum is that coordinate. Documents that agree on all coordinates of a band meet in a
bucket, and every link is confirmed on the full shingle sets.

No step emits all pairs of a bucket. Documents with equal sets are one class from the
start. A bucket links its members to its smallest one only. Where its members are then still
in different groups, an exact search takes over: two sets that overlap enough must share
one of their rarest shingles, so documents that merely have a common passage never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import mixed, shingle_hashes
from tidemark.llm.storage import saved
from tidemark.llm.tokens import release_memory
from tidemark.operators.components import connected_components

RING = 1 << 20
BANDS = 50
ROWS = 6


@lru_cache(maxsize=1)
def _shifted_permutations(coordinates: int, seed: int = 5) -> np.ndarray:
    """Row p holds, for each coordinate, the value of place p under the shifted permutation."""
    permutation = np.random.default_rng(seed).permutation(RING).astype(np.int32)
    ring = np.append(permutation, permutation[:coordinates])
    return np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set of shingle hashes."""
    values, out = _shifted_permutations(coordinates), None
    places = (shingles >> np.uint64(44)).astype(np.int64)
    for at in range(0, len(places), 4096):
        least = values[places[at:at + 4096]].min(axis=0)
        out = least if out is None else np.minimum(out, least)
    return out


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash per band for each row of coordinates."""
    rows = signatures.reshape(len(signatures), bands, -1).astype(np.uint64)
    total = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return total


def sketch(docs: DataFrame, width: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands) of every text.

    ``set_a`` and ``set_b`` are equal for equal sets; a text without words has no bands.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, hashes, offsets in shingle_hashes(batch.column(1), width):
                sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                full = [i for i, s in enumerate(sets) if len(s)]
                found = np.zeros((len(sets), bands), np.uint64)
                if full:
                    found[full] = band_hashes(np.stack([signature(sets[i], bands * rows) for i in full]), bands)
                sums = np.array([[s.sum(), np.bitwise_xor.reduce(mixed(s))] for s in sets], np.uint64).view(np.int64)
                ends = np.cumsum([bands if len(s) else 0 for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                              pa.array(found[full].ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
            release_memory()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_a long, set_b long, "
             "bands array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles): the distinct shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, hashes, offsets in shingle_hashes(batch.column(1), width):
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(offsets[:-1], offsets[1:])]
                ends = np.cumsum([len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(sets)))],
                    ["doc_id", "shingles"])
            release_memory()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>")


def _close(a: str | Column, b: str | Column, percent: int) -> Column:
    """Whether sets of these sizes can overlap enough at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def sets_of(docs: DataFrame, named: DataFrame, width: int) -> DataFrame:
    """Full shingle sets of the documents in ``named``; a short list is broadcast by its size on disk."""
    return saved(shingle_sets(docs.join(saved(named.distinct(), "named"), "doc_id", "left_semi"), width), "shingle-sets")


def confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets have 100 * intersection >= percent * union."""
    u = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
    v = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(u, "u").join(v, "v")
            .select("u", "v", common.alias("common"), (F.size("a") + F.size("b")).alias("both"))
            .filter(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("u", "v"))


def sharing_rare(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of different ``component`` that may overlap enough, found by their rarest shingles.

    Each set is put in one common order, rarest shingles first. Where two sets share a
    shingle, at most what follows it in either can be common besides; if that is too little
    for their sizes, the shingle names no pair. The first shingle that two sets share always
    passes if they overlap enough, so no such pair is left out. Sets that differ from all
    others in too many shingles of their own meet nobody, however much text is common to all.
    """
    shingles = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = (shingles.join(spread, "shingle").groupBy("doc_id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common")))
    # Shingles found in one document only come first in the order and pair with nothing.
    keep = (F.size("common") - F.ceil(F.col("size") * percent / 100) + 1).cast("int")
    rare = (ranked.filter(keep > 0)
            .select("doc_id", "size", F.size("common").alias("shared"), F.posexplode(F.slice("common", F.lit(1), keep)))
            .select("doc_id", "size", F.col("col.shingle").alias("shingle"), (F.col("shared") - F.col("pos")).alias("left"))
            .join(groups, "doc_id"))
    mixed_ = rare.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
    rare = saved(rare.join(mixed_.select("shingle"), "shingle"), "rare-shingles")

    def enough(left: str, other_size: str) -> Column:
        return F.col(left) * (100 + percent) >= (F.col("size") + F.col(other_size)) * percent

    # The smaller set of a pair needs the most in common for its size, so fewer of its shingles count.
    smaller = rare.filter(enough("left", "size"))
    larger = rare.select("shingle", *(F.col(c).alias(f"_{c}") for c in ("doc_id", "size", "left", "component")))
    return (smaller.join(larger, "shingle")
            .filter((F.struct("size", "doc_id") < F.struct("_size", "_doc_id")) & (F.col("component") != F.col("_component"))
                    & enough("left", "_size") & enough("_left", "_size"))
            .select(F.least("doc_id", "_doc_id").alias("u"), F.greatest("doc_id", "_doc_id").alias("v")).distinct())


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS,
                          rows: int = ROWS) -> DataFrame:
    """Connected groups of documents linked by 100 * intersection >= percent * union of shingle sets.

    Returns (doc_id, n_shingles, component_id, kept), one per row of ``docs``: the smallest
    doc_id of the group, and whether the row has it. A text without words or null links with
    nothing. Rows with a null doc_id can't be named by a group and are left out; repeated
    rows are copies of each other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    sketches = saved(sketch(docs, width, bands, rows), "sketches")
    classes = (sketches.filter("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("class_id"), F.min("n_shingles").alias("size")))
    members = sketches.select("doc_id", "set_a", "set_b", "bands").dropDuplicates(["doc_id"])
    buckets = saved(members.join(classes, ["set_a", "set_b"]).filter("doc_id = class_id")
                    .select("class_id", "size", F.explode("bands").alias("band")), "buckets")
    shared = (buckets.groupBy("band").agg(F.min(F.struct("class_id", "size")).alias("hub"), F.count("*").alias("n"))
              .filter("n > 1").select("band", "hub"))
    shared = saved(buckets.join(shared, "band"), "shared-buckets")
    stars = saved(shared.filter((F.col("class_id") != F.col("hub.class_id")) & _close("size", "hub.size", percent))
                  .select(F.col("hub.class_id").alias("u"), F.col("class_id").alias("v")).distinct(), "stars")
    named = stars.select(F.explode(F.array("u", "v")).alias("doc_id"))
    links = saved(confirmed(sets_of(docs, named, width), stars, percent), "links")

    groups = connected_components(links).select(F.col("node").alias("class_id"), "component")
    placed = saved(shared.select("band", "class_id").join(groups, "class_id", "left")
                   .select("band", F.col("class_id").alias("doc_id"), F.coalesce("component", "class_id").alias("component")),
                   "placed")
    split = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
    unsettled = saved(placed.join(split.select("band"), "band").select("doc_id", "component").distinct(), "unsettled")
    sets = sets_of(docs, unsettled.select("doc_id"), width)
    rest = sharing_rare(sets, unsettled, percent).join(stars, ["u", "v"], "left_anti")
    links = saved(links.unionByName(confirmed(sets, rest, percent)), "all-links")
    groups = connected_components(links).select(F.col("node").alias("class_id"), "component")

    named = classes.join(groups, "class_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "class_id").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(named, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at least 80 % in common."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4)
