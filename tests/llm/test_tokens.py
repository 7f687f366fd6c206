"""The shared text encoder against the tokenizer itself. All words are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm.tokens import TextEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Counted:
    """A tokenizer that counts the strings it is given."""

    strings = 0

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __getattr__(self, name: str):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts: list[str], **options):
        Counted.strings += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """8,000 different words, most of them only letters, with accents and ligatures among them."""
    draw = np.random.default_rng(4)
    parts = "the an or ti un é ß ção Ÿ ÿ ŉ ª ǆ".split()
    words = list(dict.fromkeys("".join(draw.choice(parts, 6)) for _ in range(8200)))[:8000]
    odd = ["it's", "x.\nY", "\n", "a1b2", "..", "<|endoftext|>", "ÿÿ.", "don't,", " wide", "end\u0000", "tab\there", "да 東京 한"]
    return [" ".join(words[i:i + 100]) + "." for i in range(0, 8000, 100)] + odd + [" ".join(odd), "", "  two  ", "ÿ"]


def own_ids(texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("joins_words", [True, False])
def test_ids_equal_those_of_whole_texts(texts, joins_words):
    encoder = TextEncoder(TOKENIZER, cached_words=1000)
    assert encoder.joins_words
    encoder.joins_words = joins_words
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array([*texts, None]))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [*own_ids(texts), []]


def test_new_words_share_calls_of_the_tokenizer(texts):
    encoder = TextEncoder(TOKENIZER)
    for name, value in list(vars(encoder).items()):
        if isinstance(value, Tokenizer):
            setattr(encoder, name, Counted(value))
    encoder.encode(pa.array(texts))
    assert 0 < Counted.strings < 400
