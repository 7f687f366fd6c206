"""Token ids of whole texts, encoded once per distinct word.

Byte-level BPE tokenizers cut a text into words before they merge bytes, and a cut
always falls between a visible character and a following blank. Texts are therefore
split at blanks, each distinct word is encoded once per batch (and kept in a bounded
cache across batches), and the ids are gathered back into document order with numpy.
The ids equal those of encoding each text as a whole.
"""

from __future__ import annotations

import ctypes
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: A blank that does not follow a visible Latin character: the text may have a run of white space there.
_BLANK_IN_RUN = "[^!-~¡-ɏ] "
_NOTHING, _BLANK = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
#: Strings given to the tokenizer at a time.
_RUN = 1024
#: Words of letters that the tokenizer merges as one string.
_JOINED = 64
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each of the 256 bytes."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    letters = [chr(b if b in printable else next(others)) for b in range(256)]
    assert set(letters) == set(ByteLevel.alphabet())
    return letters


def _strings(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


def _taken(ids: np.ndarray, offsets: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the numbered ``strings`` one after another, and their offsets in the result."""
    starts = offsets[strings]
    lengths = offsets[strings + 1] - starts
    ends = np.append(0, np.cumsum(lengths))
    return ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], ends


class TextEncoder:
    """Encodes Arrow string arrays with a byte-level BPE tokenizer file."""

    def __init__(self, path: str, cached_words: int = 200_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.cached_words = cached_words
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self._forget()
        #: The merges alone, for words whose bytes are already written as letters of the vocabulary.
        self.merges = Tokenizer(self.tokenizer.model)
        letters = byte_letters()
        # UTF-8 has no byte 0xFF, so no word holds its letter. It ends each word in place of a line break.
        end = letters[0xFF]
        self.end_id = self.tokenizer.token_to_id(end)
        self.letters = np.array([ord(c) for c in letters], "<u4")
        self.letters[ord("\n")] = ord(end)
        #: Whether merges alone give the ids of a word, and none reaches over the end of a word.
        self.joins_words = (
            self.tokenizer.normalizer is None and not self.tokenizer.model.ignore_merges and self.end_id is not None
            and all(t.special for t in self.tokenizer.get_added_tokens_decoder().values())
            and not any(end in token for token in self.tokenizer.get_vocab() if token != end))

    def _forget(self) -> None:
        """Empties the cache, in which each known string has a number, and ``offsets`` its place in ``ids``."""
        self.known = {"": 0}
        self.ids, self.offsets = np.zeros(0, self.dtype), np.zeros(2, np.int64)

    def _text_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, and how many each has."""
        ids, lengths = array(self.code), array("q")
        # An encoding takes about a kilobyte besides its ids, so only a run of them is held at a time.
        for at in range(0, len(texts), _RUN):
            for encoding in self.tokenizer.encode_batch_fast(texts[at:at + _RUN], add_special_tokens=False):
                ids.extend(array(self.code, encoding.ids))
                lengths.append(len(encoding))
        return np.array(ids, self.dtype), np.array(lengths, np.int64)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for strings that are one word each, without line breaks.

        Most of the time for a short string is not spent on its merges, so many words share a string.
        """
        runs = [np.zeros(0, self.dtype)]
        for at in range(0, len(words), _JOINED):
            run = "\n".join(words[at:at + _JOINED]) + "\n"
            run = self.letters[np.frombuffer(run.encode(), np.uint8)].tobytes().decode("utf-32-le")
            encoding, = self.merges.encode_batch_fast([run], add_special_tokens=False)
            runs.append(np.array(array(self.code, encoding.ids), self.dtype))
        ids = np.concatenate(runs)
        ends = ids == self.end_id
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _numbers(self, parts: list[str]) -> np.ndarray:
        """The number of each part in the cache; only parts not met before are encoded."""
        known = self.known
        numbers = np.fromiter(map(known.get, parts, repeat(-1)), np.int64, len(parts))
        missing = np.flatnonzero(numbers < 0)
        words, others = [], []
        for part in dict.fromkeys(parts[i] for i in missing.tolist()):
            one_word = self.joins_words and part.lstrip(" ").isalpha() and part[:2] != "  "
            (words if one_word else others).append(part)
        for strings, encode in ((words, self._word_ids), (others, self._text_ids)):
            ids, lengths = encode(strings)
            known.update(zip(strings, range(len(known), len(known) + len(strings))))
            self.ids = np.append(self.ids, ids)
            self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(lengths))
        numbers[missing] = [known[parts[i]] for i in missing.tolist()]
        return numbers

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct words, and how many each has.

        The tokenizer cuts between a letter and following punctuation other than an
        apostrophe, so both sides are encoded apart and more words repeat.
        """
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        stems = pc.if_else(pc.match_substring_regex(stems, r"\pL$"), stems, words)
        coded = stems.dictionary_encode()
        cut = np.flatnonzero(pc.not_equal(pc.binary_length(words), pc.binary_length(stems))
                             .to_numpy(zero_copy_only=False))
        sides = np.zeros((len(words), 2), np.int64)
        sides[:, 0] = self._numbers(_strings(coded.dictionary))[coded.indices.to_numpy()]
        sides[cut, 1] = self._numbers([w[len(s):] for w, s in zip(_strings(words.take(cut)), _strings(stems.take(cut)))])
        ids, offsets = _taken(self.ids, self.offsets, sides.ravel())
        return ids, np.diff(offsets[::2])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the offsets at which each text's ids start and end.

        A null text has no ids.
        """
        if len(self.known) > self.cached_words:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _BLANK_IN_RUN)
        spaced = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = split.offsets.to_numpy()[:-1].astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        words = coded.dictionary
        # A text's first word has no blank before it, so it gets a code of its own.
        opening, opening_codes = np.unique(codes[first], return_inverse=True)
        codes[first] = len(words) + opening_codes
        codes[first[spaced]] = len(words) + len(opening) + np.arange(len(spaced))
        ids, lengths = zip(self._words(pc.binary_join_element_wise(_NOTHING, words, _BLANK)),
                           self._words(words.take(opening)), self._text_ids(_strings(texts.take(spaced))))
        out, offsets = _taken(np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(lengths))), codes)
        return out, np.append(offsets[first], offsets[-1])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker.

    Spark runs a worker per core, so threads of the tokenizer's own would only cost memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each document, and the new offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _trim() -> Callable[[int], int]:
    """The C library's call that returns freed memory, where it has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)


def release_memory() -> None:
    """Gives freed memory back to the machine, which workers that live on would keep from others.

    Arrow has a pool of its own; numpy, strings and the tokenizer use the C library's.
    """
    pa.default_memory_pool().release_unused()
    _trim()(0)


def gathered(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``size`` bytes, but for the last."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.concat_batches(held)
            held, total = [], 0
    if held:
        yield pa.concat_batches(held)


def in_slices(batches: Iterable[pa.RecordBatch], size: int = 1 << 19, column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text each; a longer text comes alone.

    The arrays that encoding needs grow with the text, so rows alone would not bound them.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
        release_memory()


def token_count(text: str | Column, tokenizer_path: str | None = None) -> Column:
    """Number of token ids of a text, 0 for null; by default those of ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        counts = [np.diff(text_encoder(path).encode(part.column(0))[1]) for part in in_slices([rows], column=0)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return count(text)
