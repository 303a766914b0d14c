"""Words of whole texts as hash arrays, in runs of bounded size.

A long text is cut between words into several runs.  Each run after the first repeats
the last words of the one before, so a phrase across the cut is seen whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hostlake.llm.bytetext import LOWER, PIECE_BYTES, Texts, Words, pieces, words


class Run(NamedTuple):
    """Consecutive words of some texts of a column."""

    hash: np.ndarray
    #: Number of the text in the column, never falling.
    text: np.ndarray
    #: Rises where a text or a phrase ends between two words.
    part: np.ndarray
    #: How many words at the front were already in the run before, and the number of the first word in its text.
    repeated: int
    first: int
    #: Numbers of the texts that begin or go on in this run: from, up to.
    texts: range
    #: Bytes of the new words, and where they lie.
    data: np.ndarray
    words: Words


def byte_table(separators: str) -> np.ndarray:
    """What each byte counts as: A-Z as a-z, ASCII separators as a space, all else as itself."""
    table = LOWER.copy()
    table[list(separators.encode("ascii"))] = 0x20
    return table


def _spans(texts: Texts, cut: int | None) -> Iterator[tuple[int, int]]:
    """The texts as one span, or a single long one as several that end before a space."""
    data, lo = texts.data, 0
    if cut is None or len(texts) > 1 or len(data) <= 2 * cut:
        yield 0, len(data)
        return
    while lo < len(data):
        hi = lo + cut
        while hi < len(data) and not len(near := np.flatnonzero(data[hi:hi + cut] == 0x20)):
            hi += cut
        hi = min(hi + int(near[0]), len(data)) if hi < len(data) else len(data)
        yield lo, hi
        lo = hi


def word_runs(column: pa.Array, table: np.ndarray, breaks: np.ndarray | None = None, repeat: int = 0,
              cut: int | None = PIECE_BYTES) -> Iterator[Run]:
    """All words of a text column in order.

    ``table`` is from ``byte_table``; ``breaks`` marks bytes that end a phrase.  A text of more than
    twice ``cut`` bytes comes in runs of about that size, unless ``cut`` is None.
    """
    number = 0
    for texts in pieces(column):
        plain = Texts(table[texts.data], texts.offsets)
        old = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        seen, ended = 0, 0
        for lo, hi in _spans(plain, cut):
            whole = (lo, hi) == (0, len(plain.data))
            span = plain if whole else Texts(plain.data[lo:hi], np.array([0, hi - lo]))
            found = words(span)
            part = found.text.astype(np.int64)
            if breaks is not None:
                ends = np.cumsum(breaks[texts.data[lo:hi]])
                part += ended + ends[found.start]
                ended += int(ends[-1]) if len(ends) else 0
            hashes, part = np.concatenate([old[0], found.hash]), np.concatenate([old[1], part])
            text = number + np.concatenate([np.zeros(len(old[0]), np.int64), found.text])
            yield Run(hashes, text, part, len(old[0]), seen - len(old[0]), range(number, number + len(texts)), span.data, found)
            seen += len(found.hash)
            old = (hashes[-repeat:], part[-repeat:]) if repeat else old
        number += len(texts)
