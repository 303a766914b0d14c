"""Texts as flat UTF-8 byte arrays, for column functions that work on whole Arrow batches with numpy.

White space is the six ASCII characters space and \\t to \\r.  Their bytes occur in
UTF-8 only as themselves, so words can be cut on bytes and stay whole characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in pieces of about this many bytes (one longer text is a piece of its own)
#: and at most so many texts, so a task's memory does not follow the size of the Arrow batch.
PIECE_BYTES, PIECE_TEXTS = 1 << 20, 1024

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_STEP = 0x9E3779B97F4A7C15 | 1
_POWERS = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Texts(NamedTuple):
    """Bytes of several texts, one after another; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self) -> np.ndarray:
        """Number of the text that each byte belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def count(self, table: np.ndarray) -> np.ndarray:
        """Per text, the bytes that a table of 256 flags marks."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(table[self.data], out=total[1:])
        return np.diff(total[self.offsets])


class Words(NamedTuple):
    """Words of several texts: first byte, end, text number, and a 64-bit hash of their bytes."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def pieces(column: pa.Array) -> Iterator[Texts]:
    """The column's texts in order, in pieces of bounded size.  A null counts as an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + PIECE_BYTES, "right")) - 1)
        hi = min(hi, lo + PIECE_TEXTS)
        yield Texts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def per_text(column: pa.Array, function: Callable[[Texts], np.ndarray], dtype) -> np.ndarray:
    """``function`` over every piece, its rows joined in order."""
    parts = [function(t) for t in pieces(column)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on one another."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and of its inverse, modulo 2**64."""
    global _POWERS
    if len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        both = []
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS = both[0], both[1]
    return _POWERS


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def words(texts: Texts, lower: bool = False) -> Words:
    """All words of the texts.  ``lower`` turns A-Z into a-z before hashing."""
    data = LOWER[texts.data] if lower else texts.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[texts.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    power, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=total[1:])
    text = np.searchsorted(texts.offsets, start, "right").astype(np.int32) - 1
    return Words(start, end, text, mix((total[end] - total[start]) * inverse[start]))


def sums(text: np.ndarray, values: np.ndarray | None, n: int) -> np.ndarray:
    """Sum of ``values`` (or the count) per text."""
    return np.bincount(text, values, minlength=n)[:n]
