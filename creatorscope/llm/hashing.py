"""Vectorised 64-bit fingerprints of words and of runs of words.

A word is a run of characters other than the space and the ASCII controls
from tab to carriage return. All words of an Arrow batch are hashed at once
from its byte buffer by a polynomial rolling hash modulo 2**64: a prefix sum
of ``value * BASE**position`` gives the hash of any range by one subtraction
and one multiplication with an inverse power.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
#: Bytes hashed at once; bounds the memory of the prefix sums.
CHUNK_BYTES = 1 << 20


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``data`` is the byte buffer; word ``i`` is ``data[starts[i]:ends[i]]``
    and the words of text ``t`` are ``bounds[t]:bounds[t + 1]``. The bytes of
    text ``t`` are ``data[offsets[t]:offsets[t + 1]]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for ``i`` below ``n``."""
    return _powers(base, max(16, int(n - 1).bit_length() if n > 1 else 0))[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and the offsets between them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _word_heads(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and which of them begin one."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    return inside, first


def word_counts(texts: pa.Array) -> np.ndarray:
    """How many words each text has."""
    data, offsets = text_buffers(texts)
    starts = np.flatnonzero(_word_heads(data, offsets)[1])
    return np.diff(np.searchsorted(starts, offsets))


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word of the texts; ``lower`` folds A-Z to a-z."""
    data, offsets = text_buffers(texts)
    inside, first = _word_heads(data, offsets)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + CHUNK_BYTES, side="right")))
        high = ends[to - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_byte_values(lower)[data[low:high]] * powers(BYTE_BASE, high - low), out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * powers(inverse(BYTE_BASE), high - low)[s]
        at = to
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), mixed(hashes))


def folded(words: Words) -> np.ndarray:
    """The bytes of all words, one after another, with A-Z as a-z."""
    lengths = words.ends - words.starts
    ahead = np.cumsum(lengths) - lengths
    data = words.data[np.arange(lengths.sum()) + np.repeat(words.starts - ahead, lengths)]
    return np.where((data >= ord("A")) & (data <= ord("Z")), data + np.uint8(32), data)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(WORD_BASE, len(hashes)), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * powers(inverse(WORD_BASE), n))


def text_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that lie within one text, and where each starts."""
    inside = np.arange(max(0, len(words.hashes) - size + 1))
    inside = inside[words.bounds[1:][words.texts()[inside]] - inside >= size]
    return windows(words.hashes, size)[inside], inside
