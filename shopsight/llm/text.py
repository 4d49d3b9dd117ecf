"""Whole texts as numpy byte arrays: words, word hashes and shingles of many rows at once.

Arrow hands a task its texts as one UTF-8 buffer with row offsets. The functions here work on
that buffer, so no Python string is made per row or word. A word is a run of bytes other than
space and 0x09-0x0D; all of these are single bytes in UTF-8, so splitting bytes and splitting
characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Text bytes worked on at once; a longer single text makes a block of its own.
BLOCK_BYTES = 1 << 19

_IS_SPACE = np.isin(np.arange(256), list(SPACE_BYTES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_CODE = _BYTE_CODE[_LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1


@dataclass
class Block:
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes and where each row starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first


def blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``block_bytes``; nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def segment_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``inside``, cut where a row ends."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(inside), bool)
    before[0], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(inside), bool)
    after[-1], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def word_bounds(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each row the index of its first word.

    The last array has one more entry than there are rows.
    """
    starts, ends = segment_bounds(~_IS_SPACE[block.data], block.offsets)
    return starts, ends, np.searchsorted(starts, block.offsets)


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, grown to the longest block."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * BLOCK_BYTES)
            inverse = pow(_BASE, -1, 2**64)
            self.up, self.down = np.ones(size, np.uint64), np.ones(size, np.uint64)
            self.up[1:] = np.cumprod(np.full(size - 1, _BASE, np.uint64))
            self.down[1:] = np.cumprod(np.full(size - 1, inverse, np.uint64))
        return self.up, self.down


_powers = _Powers()


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte range; A-Z count as a-z when ``lower`` is set."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODE if lower else _BYTE_CODE)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the index of each row's first one.

    A row of fewer words has its whole sequence as its one shingle; a row without words none.
    """
    counts = np.diff(firsts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(made)])
    row = np.repeat(np.arange(len(counts)), made)
    at = np.arange(starts[-1]) - starts[row] + firsts[row]
    left = firsts[row + 1] - at
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        word = np.where(k < left, padded[at + k], np.uint64(k + 1))
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + word)
    return out, starts
