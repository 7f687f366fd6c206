"""Aligns the tokens of two tokenizers on the bytes that they cover.

Everything within a block of documents is a table operation on Arrow data. Token lists are
flattened with the index of their document, and running sums of token lengths that restart at
each document give every token's end. A full outer join of both sides on (document, end) then
holds one row per stretch of text between two neighbouring ends: filled backwards, it names the
two tokens that overlap there. Rows that both sides reach close a group.

How many documents link a pair of token ids is counted per block and merged by Spark.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.blocks import block_numbers, keys_of, saved_blocks, with_answers
from tidemark.llm.tokens import byte_letters, in_slices, text_encoder

#: Bytes of text in a block.
BLOCK = 1 << 20
_SPACE = "▁"
#: Texts in which blanks can join to longer pieces, or stand where a piece starts.
_JOINED_BLANKS = f"^ | $|  |{_SPACE}"


class PieceEncoder:
    """Encodes Arrow string arrays with a piece model that puts a space before each text.

    No piece reaches over a blank between two words, so each different word is encoded once.
    """

    def __init__(self, path: str, cached_words: int = 200_000):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.cuts_at_blanks = not any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        self.token_bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(_SPACE, " ").encode()
             for i, p in enumerate(pieces)], pa.large_binary())
        self.cached_words = cached_words
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)] if texts else []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the offsets at which each text's ids start and end."""
        texts = texts.cast(pa.large_string())
        whole = pc.match_substring_regex(texts, _JOINED_BLANKS if self.cuts_at_blanks else "")
        alone = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        split = pc.split_pattern(pc.if_else(whole, pa.scalar("", pa.large_string()), texts), " ")
        first = split.offsets.to_numpy()[:-1].astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        codes[first[alone]] = len(words) + np.arange(len(alone))
        if len(self.known) > self.cached_words:
            self.known = {}
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self._encode(new)))
        ids = [self.known[w] for w in words] + self._encode(texts.take(pa.array(alone)).to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, taken = np.cumsum(lengths) - lengths, lengths[codes]
        ends = np.append(0, np.cumsum(taken))
        flat = np.frombuffer(b"".join(ids), np.int32)
        out = flat[np.repeat(starts[codes] - ends[:-1], taken) + np.arange(ends[-1])]
        return out, np.append(ends[first], ends[-1])


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a piece model, loaded once per Python worker."""
    return PieceEncoder(path)


@lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> pa.Array:
    """The bytes of each token of a byte-level tokenizer file, whose vocabulary writes every byte as a letter."""
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    tokenizer = text_encoder(path).tokenizer
    return pa.array([bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())],
                    pa.large_binary())


@lru_cache(maxsize=2)
def _labels(a_size: int, b_size: int) -> pa.Array:
    """Decimal ids with what follows them: first all of A before ``,`` and ``|``, then of B before ``,``, ``;`` and nothing."""
    parts = [f"{i}{mark}" for size, marks in ((a_size, ",|"), (b_size, (",", ";", ""))) for mark in marks for i in range(size)]
    return pa.array(parts, pa.large_binary())


def _lists(ids: np.ndarray, offsets: np.ndarray, usable: pa.Array) -> pa.Array:
    """The ids of each text as lists, empty where the text is not ``usable``."""
    lists = pa.LargeListArray.from_arrays(pa.array(offsets.astype(np.int64)), pa.array(ids.astype(np.int64)))
    return lists if pc.all(usable).as_py() else pc.if_else(usable, lists, pa.scalar([], lists.type))


def _joined(values: pa.Array, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Runs of ``values``, cut at ``offsets``, as one value each; the bytes are not copied."""
    ends = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(ends[offsets]), values.buffers()[2]])


def token_ends(tokens: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Where each token of each list ends: the list's number times 2**32, plus the bytes up to the token's end."""
    document = pc.list_parent_indices(tokens)
    running = pc.cumulative_sum(pc.binary_length(token_bytes).take(pc.list_flatten(tokens)))
    before = pa.concat_arrays([pa.array([0], pa.int64()), running]).take(tokens.offsets.slice(0, len(tokens)))
    return pc.add(pc.shift_left(document, 32), pc.subtract(running, before.take(document)))


def align(a: pa.Array, b: pa.Array, a_bytes: pa.Array, b_bytes: pa.Array) -> pa.Table:
    """One row per overlapping pair of tokens of two list arrays that cover the same bytes.

    Columns: ``document``, ``a`` and ``b``, the places of both tokens among all tokens of their
    side, and ``closes``, whether both tokens end there. Rows are in text order.
    """
    sides = [pa.table({"end": token_ends(tokens, token_bytes), name: pa.array(np.arange(len(tokens.flatten())))})
             for name, tokens, token_bytes in (("a", a, a_bytes), ("b", b, b_bytes))]
    met = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    return pa.table({"document": pc.shift_right(met["end"], 32), "a": pc.fill_null_backward(met["a"]),
                     "b": pc.fill_null_backward(met["b"]),
                     "closes": pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"]))})


def groups_text(a: pa.Array, b: pa.Array, links: pa.Table, sizes: tuple[int, int]) -> pa.Array:
    """The groups of each document as text: ids of A, ``|``, ids of B, and ``;`` between groups."""
    last_a, last_b = (links.filter(links["closes"])[side].to_numpy() for side in ("a", "b"))
    ids = [x.flatten().to_numpy() for x in (a, b)]
    marks = [np.zeros(len(i), np.int64) for i in ids]
    marks[0][last_a] = 1
    marks[1][last_b] = 1
    ends = b.offsets.to_numpy()
    marks[1][ends[1:][np.diff(ends) > 0] - 1] = 2
    # A token stands after all tokens of earlier groups, and one of B after those of A in its own.
    group_a, group_b = (np.searchsorted(last, np.arange(len(i))) for last, i in zip((last_a, last_b), ids))
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    order[np.arange(len(ids[0])) + np.append(0, last_b + 1)[group_a]] = ids[0] + marks[0] * sizes[0]
    order[np.arange(len(ids[1])) + (last_a + 1)[group_b]] = 2 * sizes[0] + ids[1] + marks[1] * sizes[1]
    return _joined(_labels(*sizes).take(pa.array(order)), a.offsets.to_numpy() + b.offsets.to_numpy(), pa.large_string())


def _block(number: int, doc_ids: pa.Array, texts: pa.Array, a_path: str, b_path: str) -> pa.RecordBatch:
    """One row for a block of documents, as ``aligned_blocks`` describes it."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    nothing, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(nothing, texts, blank)
    a_bytes, pieces = byte_level_tokens(a_path), piece_encoder(b_path)
    encoded = text_encoder(a_path).encode(spaced), pieces.encode(texts)
    usable = pc.greater(pc.binary_length(texts), 0)
    for (ids, offsets), token_bytes in zip(encoded, (a_bytes, pieces.token_bytes)):
        covered = _joined(token_bytes.take(pa.array(ids)), offsets, pa.large_binary())
        usable = pc.and_(usable, pc.equal(covered, spaced.cast(pa.large_binary())))
    a, b = (_lists(ids, offsets, usable) for ids, offsets in encoded)
    links = align(a, b, a_bytes, pieces.token_bytes)
    pair = pc.add(pc.shift_left(a.flatten().take(links["a"]), 32), b.flatten().take(links["b"]))
    uses = pa.table({"document": links["document"], "pair": pair}).group_by(
        ["document", "pair"], use_threads=False).aggregate([([], "count_all")])
    pairs = uses.group_by("pair", use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    closed = links["document"].filter(links["closes"])
    documents = pa.StructArray.from_arrays(
        [doc_ids, pc.list_value_length(a), pc.list_value_length(b),
         *(pa.array(np.bincount(c.to_numpy(), minlength=len(texts))) for c in (closed, links["document"])),
         groups_text(a, b, links, (len(a_bytes), len(pieces.token_bytes))).cast(pa.string())],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    counts = pa.StructArray.from_arrays(
        [pc.shift_right(pairs["pair"], 32).chunk(0), pc.bit_wise_and(pairs["pair"], (1 << 32) - 1).chunk(0),
         pairs["count_all"].chunk(0)], ["a", "b", "documents"])
    used = pa.StructArray.from_arrays(
        [c.combine_chunks().cast(pa.int32()) for c in (uses["document"], pc.index_in(uses["pair"], pairs["pair"].chunk(0)),
                                                        uses["count_all"])], ["document", "place", "links"])
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (documents, counts, used)]
    return pa.RecordBatch.from_arrays([pa.array([number]), *lists], ["block", "documents", "pairs", "uses"])


def aligned_blocks(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Blocks of documents with both tokenizers' ids aligned: one row per block.

    ``documents`` lists each document's counts and groups, ``pairs`` the different pairs of ids
    that the block links with the number of documents that do, and ``uses`` how many links each
    document (its place in the list) has of each pair (its place in ``pairs``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = block_numbers()
        for batch in in_slices(batches, BLOCK):
            yield _block(next(numbers), batch.column(0), batch.column(1), a_path, b_path)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"block long, documents array<struct<doc_id:{doc_id},n_a:long,n_b:long,n_groups:long,n_links:long,groups:string>>, "
             "pairs array<struct<a:long,b:long,documents:long>>, uses array<struct<document:int,place:int,links:int>>")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(a, b, documents, best): how many documents link each pair, and whether none of A's id has more."""
    merged = keys_of(blocks, "pairs").groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    # An id has at most as many partners as the other vocabulary has entries.
    return merged.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def align_documents(docs: DataFrame, a_path: str, b_path: str,
                    keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """How the tokens of two tokenizers line up in each text, one row per row of ``docs``.

    ``a_path`` is a byte-level tokenizer file, which encodes a space and the text; ``b_path`` a
    piece model, which adds that space itself. Returns doc_id, ``n_a`` and ``n_b`` tokens,
    ``n_groups`` between the places where tokens of both end, ``n_links`` pairs of overlapping
    tokens, ``n_best`` of them whose pair of ids is linked by the most documents of all pairs
    with that id of A, ``count_sum`` of those numbers of documents over the links, and
    ``groups``, such as ``a1,a2|b1;a3|b2,b3`` in ids.

    A null or empty text, and one that either tokenizer doesn't reproduce byte for byte, has no
    tokens: its numbers are 0 and its groups empty. Repeated rows count as documents of their
    own. ``keep`` is applied to the groups before they are stored; other columns are ignored.
    """
    blocks = aligned_blocks(docs, a_path, b_path)
    blocks = saved_blocks(blocks.withColumn("documents", F.transform(
        "documents", lambda d: d.withField("groups", keep(d["groups"])))), "aligned")
    answers = keys_of(blocks, "pairs").drop("documents").join(pair_counts(blocks), ["a", "b"]).select(
        "block", "place", "documents", "best")
    fields = blocks.schema["documents"].dataType.elementType.fields

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        documents, uses = (block[c].combine_chunks().flatten() for c in ("documents", "uses"))
        place, count, best = (found[c].to_numpy() for c in ("place", "documents", "best"))
        order = np.argsort(place)
        document, at, links = (pc.struct_field(uses, c).to_numpy() for c in ("document", "place", "links"))
        sums = [np.bincount(document, links * values[order][at], len(documents)).astype(np.int64) for values in (best, count)]
        return pa.table([*documents.flatten(), *map(pa.array, sums)], [f.name for f in fields] + ["n_best", "count_sum"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return with_answers(blocks.select("block", "documents", "uses"), answers, run, f"{schema}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a piece model line up in all documents, with a checksum of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model",
        keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
