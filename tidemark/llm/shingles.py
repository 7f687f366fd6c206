"""Hashes of word shingles, computed for whole Arrow batches with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. A text with
fewer words than a shingle takes has its whole word sequence as its only shingle; a text
without words, or null, has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text is hashed alone.
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, equal for both cases of a letter, and which bytes are white space."""
    codes = np.arange(256)
    blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    values = mixed((lower.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    return np.where(blank, np.uint64(0), values), blank


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of the texts that lie in ``data`` between ``bounds``, and each text's word offsets."""
    values, blank = _byte_values()
    size = 1 << max(16, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    outside = np.ones(len(data) + 1, bool)
    outside[:-1] = blank[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = outside[:-1]
    before[bounds] = True
    start = np.flatnonzero(before & ~outside)
    after = outside.copy()
    after[bounds[1:]] = True
    stops = np.flatnonzero(after)
    end = stops[np.searchsorted(stops, start, side="right")]
    hashes = mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(start, bounds)


def shingle_hashes(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first text, hashes, offsets) for runs of texts.

    ``hashes`` are unsigned 64-bit hashes of all shingles of the run in text order, repeats
    included; those of its i-th text lie from ``offsets[i]`` to ``offsets[i + 1]``.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, positions, data = texts.buffers()
    limits = np.frombuffer(positions, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(limits, limits[at] + _CHUNK, side="right")) - 1)
        words, offsets = _word_hashes(data[limits[at]:limits[to]], limits[at:to + 1] - limits[at])
        counts = np.diff(offsets)
        shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        ends = np.cumsum(shingles)
        first = np.repeat(offsets[:-1] - (ends - shingles), shingles) + np.arange(ends[-1])
        stop = np.repeat(offsets[1:], shingles)
        total = np.zeros(len(first), np.uint64)
        for k in range(width):
            place = np.minimum(first + k, len(words) - 1)
            # Scrambled after each word, so that no two orders of the same words add up to one hash.
            total = mixed(total * np.uint64(_BASE) + np.where(first + k < stop, words[place], np.uint64(0)))
        yield at, total, np.append(0, ends)
        at = to
