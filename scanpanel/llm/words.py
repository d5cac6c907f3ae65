"""Words and shingles of Arrow text batches as NumPy arrays.

A word is a longest run of ASCII letters, digits and characters beyond ASCII,
with A-Z lower-cased. All work runs on the UTF-8 bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BYTES = np.zeros(256, np.uint8)  # 0 for bytes outside words, else the lower-cased byte
for _b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    WORD_BYTES[_b] = _b
WORD_BYTES[65:91] = np.arange(97, 123)

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers; another seed gives an independent hash."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to floats strictly between 0 and 1."""
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return _powers(max(SLICE_BYTES, 1 << int(n).bit_length()))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; a longer text comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset at which each begins (one more at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: hash, text number, first byte and end byte of each, and the word bytes."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    code: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=len(self.offsets) - 1)


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    code = WORD_BYTES[data]
    inside = code > 0
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    if len(code):
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[:-1][offsets[:-1] < len(code)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = powers(len(code) + 1)
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * up[: len(code)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Words(hashes, rows, starts, ends, code, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a text, and the number of its first word.

    A text of fewer words, but not none, is one shingle.
    """
    counts = words.counts
    first = np.cumsum(counts) - counts
    n = len(words.hashes)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    padded = np.concatenate([words.hashes, np.zeros(size - 1, np.uint64)])
    left = (first + counts)[words.rows] - np.arange(n)  # words from here to the end of the text
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + np.where(left > k, padded[k : k + n], 0).astype(np.uint64)) if k else padded[:n].copy()
    at = np.flatnonzero((left >= size) | (np.arange(n) == first[words.rows]))
    return out[at], at
