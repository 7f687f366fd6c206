"""A store of token ids with constant-time access by document key.

Ids lie back to back in raw shard files, in ascending key order. A minimal perfect hash
index maps each key to its shard and offset: keys are dealt into buckets of bounded size,
and in each bucket a cascade of bit arrays gives every key a slot of its own without
storing the key. A stored fingerprint tells a key of the index from a foreign one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import new_folder
from tidemark.llm.tokens import in_slices, text_encoder, with_end

KEYS_PER_BUCKET = 20_000
#: Places per key in each bit array of the cascade.
ROOM = 2.0
#: Bytes read from a shard at a time.
READ_BYTES = 1 << 20

_INDEX_SCHEMA = "bucket long, sizes array<long>, bits binary, prints binary, shards binary, offsets binary, lengths binary"


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A hash of 64-bit keys for one level of the cascade."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes and bits of the cascade that sends distinct uint64 ``keys`` to 0..n-1.

    A level holds the keys that no other key of the level collides with; the rest go on.
    """
    sizes, bits, level = [], [], 0
    while len(keys):
        size = max(8, int(len(keys) * ROOM))
        place = (_mixed(keys, level) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[place]]
        level += 1
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


def slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each key; -1 for a key that is surely not in the index."""
    rank = np.cumsum(bits) - 1
    found, open_, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        place = base + (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
        hit = bits[place]
        found[open_[hit]] = rank[place[hit]]
        open_ = open_[~hit]
        base += size
    return found


@dataclass(frozen=True)
class TokenStore:
    """Where a store lies: raw shards, the index and the table of shards."""

    root: str
    buckets: int

    @property
    def shards(self) -> str:
        return f"{self.root}/shards"

    @property
    def layout(self) -> str:
        return f"{self.root}/layout"

    @property
    def index(self) -> str:
        return f"{self.root}/index"


def _key_hash(key: str) -> Column:
    return F.xxhash64(F.lit(1), F.col(key))


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(2), F.col(key)), F.lit(buckets))


def write_store(docs: DataFrame, root: str, tokenizer_path: str, end_id: int = 2, shards: int | None = None,
                key: str = "doc_id") -> TokenStore:
    """Encodes ``text`` of every row, writes the ids under ``root`` and indexes them by ``key``.

    A null text is empty and has only ``end_id``. Rows are written in ascending order of key
    (null first), then text. A key that several rows share is answered with the first of
    them; all are in the shards. Other columns are ignored.

    Each attempt of a task writes a file of its own, and only files named in the layout,
    which Spark commits, count. So a lost executor or a repeated task leaves no wrong shard.
    """
    spark = docs.sparkSession
    folder = f"{root}/shards"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, at = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        name = f"{shard:06d}-{uuid.uuid4().hex}.ids"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in in_slices(batches):
                ids, offsets = with_end(*encoder.encode(batch.column(1)), end_id)
                out.write(ids.astype(encoder.dtype).tobytes())
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([shard] * n, pa.int32()), pa.array([name] * n),
                     pa.array(at + offsets[:-1], pa.int64()), pa.array(np.diff(offsets), pa.int64()),
                     pa.array([encoder.dtype.itemsize] * n, pa.int32())],
                    ["key", "shard", "file", "offset", "length", "width"])
                at += int(offsets[-1])

    kind = docs.schema[key].dataType.simpleString()
    order = [F.col(key), F.xxhash64("text"), F.col("_row")]
    (docs.select(key, "text", F.monotonically_increasing_id().alias("_row"))
     .repartitionByRange(shards or int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
     .sortWithinPartitions(*order).select(key, "text")
     .mapInArrow(write, f"key {kind}, shard int, file string, offset long, length long, width int")
     .write.parquet(f"{root}/layout"))
    rows = spark.read.parquet(f"{root}/layout")
    store = TokenStore(root, max(1, -(-rows.count() // KEYS_PER_BUCKET)))

    def build(group: pa.Table) -> pa.Table:
        keys = group["hash"].to_numpy().view(np.uint64)
        sizes, bits = build_hash(keys)
        order = np.argsort(slots(keys, sizes, bits))
        packed = [np.packbits(bits), (keys[order] >> np.uint64(32)).astype("<u4")]
        packed += [group[c].to_numpy()[order].astype(t) for c, t in (("shard", "<i4"), ("offset", "<i8"), ("length", "<i8"))]
        return pa.table({"bucket": group["bucket"][:1].cast(pa.int64()), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                         **{n: pa.array([x.tobytes()], pa.binary())
                            for n, x in zip(("bits", "prints", "shards", "offsets", "lengths"), packed)}})

    (rows.groupBy("key").agg(F.min(F.struct("shard", "offset", "length")).alias("first"))
     .select(_bucket("key", store.buckets).alias("bucket"), _key_hash("key").alias("hash"), "first.*")
     .groupBy("bucket").applyInArrow(build, _INDEX_SCHEMA).write.parquet(store.index))
    return store


def find(store: TokenStore, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Shard, offset and length of each distinct ``key``, by the index alone; unknown keys are left out."""
    spark, kind = keys.sparkSession, keys.schema[key].dataType.simpleString()

    def look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
        if not index.num_rows:
            at, slot = np.zeros(0, np.int64), np.zeros(0, np.int64)
            parts = [np.zeros(0, t) for t in ("<i4", "<i8", "<i8")]
        else:
            row = index.slice(0, 1).to_pylist()[0]
            hashes = asked["hash"].to_numpy().view(np.uint64)
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
            slot = slots(hashes, row["sizes"], bits)
            prints = np.frombuffer(row["prints"], "<u4")
            at = np.flatnonzero((slot >= 0) & (prints[slot] == (hashes >> np.uint64(32)).astype("<u4")))
            slot = slot[at]
            parts = [np.frombuffer(row[n], t) for n, t in (("shards", "<i4"), ("offsets", "<i8"), ("lengths", "<i8"))]
        return pa.table([asked["key"].take(pa.array(at)), *(pa.array(p[slot]) for p in parts)],
                        ["key", "shard", "offset", "length"])

    asked = keys.select(F.col(key).alias("key")).distinct().select(
        "key", _bucket("key", store.buckets).alias("bucket"), _key_hash("key").alias("hash"))
    return (asked.groupBy("bucket").cogroup(spark.read.parquet(store.index).groupBy("bucket"))
            .applyInArrow(look_up, f"key {kind}, shard int, offset long, length long").withColumnRenamed("key", key))


def read_ids(store: TokenStore, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The stored ids of each distinct ``key``.

    Returns (key, start, n_tokens, ids): ``start`` counts all ids of the store before the
    document, and ``ids`` holds unsigned 32-bit little-endian integers.
    """
    spark, folder = keys.sparkSession, store.shards
    files = (spark.read.parquet(store.layout).groupBy("shard", "file", "width")
             .agg(F.sum("length").alias("_size")))
    # One row per shard file, numbered in order.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("shard", "file", "width", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = fs.FileSystem.from_uri(folder)
        opened, held, low = None, b"", 0
        for batch in batches:
            documents = []
            for name, width, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "width", "offset", "length"))):
                if name != opened:
                    file, opened, held, low = source.open_input_file(f"{path}/{name}"), name, b"", 0
                begin, size = offset * width, length * width
                if begin < low or begin + size > low + len(held):
                    held, low = file.read_at(max(size, READ_BYTES), begin), begin
                ids = np.frombuffer(held, f"<u{width}", length, begin - low)
                documents.append(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("start"), batch.column("length"), pa.array(documents, pa.binary())],
                [key, "start", "n_tokens", "ids"])

    kind = keys.schema[key].dataType.simpleString()
    return (find(store, keys, key).withColumnRenamed(key, "key").join(F.broadcast(files), "shard")
            .select("key", "shard", "file", "width", "offset", "length", (F.col("base") + F.col("offset")).alias("start"))
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(read, f"`{key}` {kind}, start long, n_tokens long, ids binary"))


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to a new store and reads each document back by its key.

    Returns (doc_id, start, n_tokens, ids_crc32), one row per key.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = write_store(docs, new_folder(spark, "token-store"), tokenizer)
    return read_ids(store, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
