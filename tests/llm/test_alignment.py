"""Alignment of two tokenizers' tokens, against a plain walk over both. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import alignment
from tidemark.llm.blocks import READ_TOGETHER, saved_blocks

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["The unbelievable river runs northwards.", "The unbelievable river runs northwards.", "river", None, "", " ", "  two  blanks ",
         "tab\tand\n\nlines \n end", "<|endoftext|> and <s> stay text", "a mark ▁ of a space", "naïve Straße 東京 🙂🙂", "<0x41> A",
         "wordwithoutanyblank" * 40, "the the the THE. the, " * 500]


def walked(text: str | None, encoders) -> tuple[list[str], list[tuple[int, int]]]:
    """Groups and links of one text."""
    tokenizer, model = encoders
    values = alignment.byte_level_tokens(BYTES).to_pylist()
    if not text:
        return [], []
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    sides = [[values[i] for i in a], [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                                      for i in b for p in [model.id_to_piece(i)]]]
    if any(b"".join(side) != (" " + text).encode() for side in sides):
        return [], []
    spans = []
    for ids, side in zip((a, b), sides):
        at, found = 0, []
        for i, value in zip(ids, side):
            found.append((at, at + len(value), i))
            at += len(value)
        spans.append(found)
    ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans)
              for start, end in zip([0, *ends], ends)]
    near = 40  # tokens further apart than this never overlap in these texts
    links = [(x[2], y[2]) for i, x in enumerate(spans[0]) for y in spans[1] if abs(x[0] - y[0]) < near and x[0] < y[1] and y[0] < x[1]]
    return groups, links


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=PIECES)


def test_alignment_equals_a_walk_over_both_sides(spark, encoders):
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(TEXTS)] + [(None, "river", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, block int, a string").repartition(3)
    expected = {i: walked(t, encoders) for i, t, *_ in rows}
    documents = Counter(pair for _, links in expected.values() for pair in set(links))
    most = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    found = alignment.align_documents(docs, BYTES, PIECES).collect()
    assert len(found) == len(rows)
    for r in found:
        groups, links = expected[r["doc_id"]]
        assert r["groups"] == ";".join(groups)
        assert (r["n_a"], r["n_b"]) == (sum(g.split("|")[0].count(",") + 1 for g in groups),
                                        sum(g.split("|")[1].count(",") + 1 for g in groups))
        assert (r["n_groups"], r["n_links"]) == (len(groups), len(links))
        assert r["n_best"] == sum(documents[p] == most[p[0]] for p in links)
        assert r["count_sum"] == sum(documents[p] for p in links)


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).collect() == []


def test_blocks_are_read_a_few_at_a_time(spark):
    blocks = saved_blocks(spark.range(40).coalesce(1), "blocks")
    groups = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in blocks.inputFiles()]
    assert sum(g.num_rows for g in groups) == 40
    assert all(g.row_group(i).num_rows <= READ_TOGETHER for g in groups for i in range(g.num_row_groups))
