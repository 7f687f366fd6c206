"""Packs tokenised documents into training sequences of a fixed capacity.

Only documents longer than a sequence are cut. Pieces are packed by bounded-space online
best fit: a fixed number of sequences is open at a time, a bitset keyed by free space finds
the open sequence that a piece fills best, and when none fits and no more may be open, the
fullest one closes first. Packing needs only the lengths, so token ids are never shuffled.
Pieces are dealt by hash over groups that pack independently; a group's last, part-filled
sequences are all that this costs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import in_slices, text_encoder, with_end

CAPACITY = 2048
OPEN_SEQUENCES = 65_536
DOCUMENTS_PER_GROUP = 100_000


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Returns (doc_id, piece, start, length, ids): ``end_id`` closes each document, ``start``
    counts its ids before the piece, and ``ids`` holds unsigned 32-bit little-endian
    integers. All pieces of a document but the first are full. A null or empty text is one
    piece with the end id; repeated rows give repeated pieces, and other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in in_slices(batches):
            ids, offsets = with_end(*encoder.encode(batch.column(1)), end_id)
            lengths = np.diff(offsets)
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = lengths - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            data = pa.Array.from_buffers(pa.large_binary(), len(row), [
                None, pa.py_buffer(np.append((offsets[:-1][row] + start), offsets[-1:]).astype(np.int64) * 4),
                pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), data.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def best_fit(lengths: Iterable[int], capacity: int = CAPACITY,
             open_sequences: int = OPEN_SEQUENCES) -> Iterator[tuple[int, int]]:
    """Yields (sequence, offset) for each length, in the order given."""
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit f is set while a sequence with f free places is open
    opened = count = 0
    for length in lengths:
        fitting = filled >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence, offset = free[space].pop()
            if not free[space]:
                filled ^= 1 << space
        else:
            if count == open_sequences:
                fullest = (filled & -filled).bit_length() - 1
                free[fullest].pop()
                if not free[fullest]:
                    filled ^= 1 << fullest
                count -= 1
            space, sequence, offset = capacity, opened, 0
            opened += 1
            count += 1
        yield sequence, offset
        if space > length:
            free[space - length].append((sequence, offset + length))
            filled |= 1 << (space - length)
        else:
            count -= 1


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY,
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a table with (doc_id, piece, length).

    Offsets of a sequence's pieces follow each other without gaps from 0. Within a group the
    longest pieces come first, so that short ones fill what is left.
    """
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def lengths() -> Iterator[int]:
            for batch in batches:
                waiting.append(batch)
                yield from batch.column("length").to_numpy().tolist()

        placed: list[tuple[int, int]] = []
        for spot in best_fit(lengths(), capacity, open_sequences):
            placed.append(spot)
            if len(placed) == waiting[0].num_rows:
                batch = waiting.pop(0)
                sequence, offset = np.array(placed, np.int64).T
                placed = []
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(sequence + base), pa.array(offset)], [*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (pieces.repartition(groups, F.xxhash64("doc_id", "piece"))
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
            .mapInArrow(place, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                   end_id: int = 0) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset), where the
    checksum covers the piece's ids as written by ``cut_documents``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    groups = max(1, round(docs.count() / DOCUMENTS_PER_GROUP))
    pieces = cut_documents(docs, path, capacity, end_id).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, groups, capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
