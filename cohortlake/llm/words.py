"""Vectorised word scanning of Arrow text columns.

A text column's UTF-8 bytes are scanned in blocks of whole documents with
NumPy, so that finding, lower-casing and hashing words costs a few
nanoseconds a byte and no Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

# Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words are runs of anything but blanks, tabs and line breaks.
BY_BLANKS = np.ones(256, dtype=bool)
BY_BLANKS[[0x20, *range(0x09, 0x0E)]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
# Longer words are hashed one by one.
_LONG = 64


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(
    texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, document offsets, bytes) of blocks of whole documents.

    Blocks hold about ``limit`` bytes; a longer document is a block of its
    own.  A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, at[first : last + 1] - at[first], raw[at[first] : at[last]]
        first = last


@dataclass
class Words:
    """The words of a block: document row, byte span and, on demand, hash."""

    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, taken eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        length = self.end - self.start
        out = length.astype(np.uint64)
        some, start, left = slice(None), self.start, length
        for _ in range(0, _LONG, 8):
            part = eights[start] & _FIRST_BYTES[np.minimum(left, 8)]
            part = (out[some] ^ part) * _BASE
            out[some] = part ^ (part >> np.uint64(32))
            more = np.flatnonzero(left > 8)
            if not len(more):
                break
            some = more if isinstance(some, slice) else some[more]
            start, left = start[more] + 8, left[more] - 8
        for i in np.flatnonzero(length > _LONG):
            word = self.data[self.start[i] : self.end[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return mix(out)


def scan(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = BY_BLANKS) -> Words:
    """The words of a block; none spans two documents."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    start = np.flatnonzero(starts)
    return Words(
        data, np.searchsorted(offsets, start, "right") - 1, start, np.flatnonzero(ends) + 1
    )


def run_hashes(doc: np.ndarray, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of one document, and where each starts.

    A document with fewer words, but not none, gives its whole sequence as
    one run.
    """
    if not len(doc):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(len(words), np.uint64)
    for k in range(min(n, len(words))):
        part = np.zeros(len(words), np.uint64)
        part[: len(words) - k] = words[k:]
        part[: len(words) - k][doc[k:] != doc[: len(doc) - k]] = 0
        total += part * np.uint64(pow(int(_BASE), k + 1, 1 << 64))
    full = np.zeros(len(doc), dtype=bool)
    if len(doc) >= n:
        full[: len(doc) - n + 1] = doc[n - 1 :] == doc[: len(doc) - n + 1]
    first = np.ones(len(doc), dtype=bool)
    first[1:] = doc[1:] != doc[:-1]
    at = np.flatnonzero(full | first)
    return mix(total[at]), at
