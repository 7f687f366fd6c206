"""Short fingerprints of whole texts that tell how much two texts have in common.

One-permutation MinHash: every shingle is hashed once, falls into one of ``BINS`` bins and
each bin keeps its least hash. Empty bins copy a filled bin chosen by a fixed random order
per bin (optimal densification), so that short texts compare fairly. Only the lowest bits
of each bin are stored, and the comparison corrects for bits that agree by chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import shingle_hashes
from tidemark.llm.storage import saved

BINS = 512
BITS = 4
WORDS = 5
#: Places of the order in which an empty bin looks for a filled one that are tried before ranks are compared.
_TRIES = 12


@lru_cache(maxsize=1)
def _orders(seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """For each bin a random order of all bins, and each bin's rank in that order."""
    order = np.argsort(np.random.default_rng(seed).random((BINS, BINS)), axis=1).astype(np.int32)
    return order, np.argsort(order, axis=1).astype(np.int32)


def bin_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The stored bits of each text's bins, and which texts have a word at all."""
    out, any_word = np.zeros((len(texts), BINS), np.uint8), np.zeros(len(texts), bool)
    order, rank = _orders()
    empty_value = np.uint32(0xFFFFFFFF)
    for at, hashes, offsets in shingle_hashes(texts, WORDS):
        n = len(offsets) - 1
        least = np.full(n * BINS, empty_value)
        row = np.repeat(np.arange(n), np.diff(offsets))
        np.minimum.at(least, row * BINS + (hashes % np.uint64(BINS)).astype(np.int64),
                      ((hashes >> np.uint64(20)) & np.uint64(0xFFFFFFFE)).astype(np.uint32))
        least = least.reshape(n, BINS)
        filled = least != empty_value
        words = filled.any(axis=1)
        doc, hole = np.nonzero(~filled & words[:, None])
        source = np.full(len(doc), -1)
        left = np.arange(len(doc))
        for attempt in range(_TRIES):
            tried = order[hole[left], attempt]
            hit = filled[doc[left], tried]
            source[left[hit]] = tried[hit]
            left = left[~hit]
        for d in np.unique(doc[left]):
            mine, some = left[doc[left] == d], np.flatnonzero(filled[d])
            source[mine] = some[rank[hole[mine]][:, some].argmin(axis=1)]
        dense = least.copy()
        dense[doc, hole] = least[doc, source]
        # Scrambled by bin, so that bins that copied the same value don't agree by chance together.
        scrambled = (dense ^ (np.arange(BINS, dtype=np.uint32) * np.uint32(0x9E3779B1))) * np.uint32(0x85EBCA6B)
        scrambled = (scrambled ^ (scrambled >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        out[at:at + n] = scrambled >> np.uint32(32 - BITS)
        any_word[at:at + n] = words
    return out, any_word


def likeness(a: np.ndarray, a_words: np.ndarray, b: np.ndarray, b_words: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, 0 to 1; texts without words are like each other only."""
    chance = 1 / (1 << BITS)
    share = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where(a_words & b_words, share, (a_words == b_words).astype(float))


def packed(values: np.ndarray, words: np.ndarray) -> list[str]:
    """Fingerprints as base64 text, two bins to the byte; empty for a text without words."""
    both = (values[:, 0::2] << BITS) | values[:, 1::2]
    return [base64.b64encode(v.tobytes()).decode() if w else "" for v, w in zip(both, words)]


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_FIELDS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> list[pa.Array]:
    """The result columns for texts that are each followed by another."""
    changed = [edited(a, b) for a, b in zip(texts, following)]
    own, later, new = (bin_values(pa.array(x, pa.large_string())) for x in (texts, following, changed))
    return [ids, pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]), pa.array(packed(*own)),
            pa.array(packed(*new)), pa.array(likeness(*own, *new)), pa.array(likeness(*own, *later))]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text, with estimates of what they share.

    The rows follow each other by descending doc_id (null last, ties by text), and after the
    last comes the first. The edited text takes its second half from the next document. A
    null text is empty. Returns one row per row of ``docs`` with doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(f.split()[0] for f in _FIELDS.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids, texts = rows.column(0), [t or "" for t in rows.column(1).to_pylist()]
                if held:
                    ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
                else:
                    first = texts[0]
                held = ids[-1:], texts[-1]
                if len(texts) > 1:
                    n = len(texts) - 1
                    yield pa.RecordBatch.from_arrays(
                        [*_compared(ids[:-1], texts[:-1], texts[1:]), pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()),
                         pa.nulls(n, pa.string())], [*names, "part", "first_text", "last_text"])
        if held:
            # The last row's successor is in another partition.
            yield pa.RecordBatch.from_arrays(
                [held[0], *(pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)),
                 pa.array([part], pa.int32()), pa.array([first]), pa.array([held[1]])],
                [*names, "part", "first_text", "last_text"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_arrays(
                _compared(rows.column(0), rows.column(1).to_pylist(), rows.column(2).to_pylist()), names)

    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), F.col("_row")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = saved(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
                  .repartitionByRange(parts, *order).sortWithinPartitions(*order).select("doc_id", "text")
                  .mapInArrow(run, f"doc_id {kind}, {_FIELDS}, part int, first_text string, last_text string"),
                  "fingerprints", compression="zstd")
    # One row per partition.
    ends, by_part = found.filter("part IS NOT NULL"), Window.orderBy("part")
    first = F.first("first_text").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("doc_id", "last_text", F.coalesce(F.lead("first_text").over(by_part), first).alias("following"))
    return found.filter("part IS NULL").select(*names).unionByName(
        ends.mapInArrow(finish, f"doc_id {kind}, {_FIELDS}"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
