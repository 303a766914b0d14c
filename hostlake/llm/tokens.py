"""Token counts of texts under a fixed vocabulary, by unigram scores over shared prefixes.

A text is cut into pre-tokens by a pattern.  The tokens of a pre-token are those of
its best-scoring split into vocabulary pieces.  The distinct pre-tokens form a trie,
walked in sorted order: the best score of a prefix is computed once for all pre-tokens
that begin with it, and where a pre-token ends its count is stored.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, letters, digits and other signs with one space before them, and white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Counts kept between texts of a task, and characters of text that are cut at once.
KEPT_COUNTS, CUT_AT_ONCE = 400_000, 1 << 20


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Pieces and log probabilities from a file of ``base64 rank`` lines.

    The file gives ranks only, so probabilities follow Zipf's law: proportional to one over the rank.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


def split_counts(pre_tokens: Iterable[bytes], vocabulary: dict[bytes, float], longest: int) -> dict[bytes, int]:
    """Pieces in the best split of each pre-token.  Ties go to the split whose last piece is shorter.

    A byte without a piece of its own counts as one piece with a very low score.
    """
    unknown, counts = min(vocabulary.values(), default=0.0) - 20, {}
    path, score, used = b"", [0.0], [0]
    for word in sorted(pre_tokens):
        same, most = 0, min(len(path), len(word))
        while same < most and path[same] == word[same]:
            same += 1
        del score[same + 1:], used[same + 1:]
        for end in range(same + 1, len(word) + 1):
            best, pieces = score[end - 1] + vocabulary.get(word[end - 1:end], unknown), used[end - 1] + 1
            for start in range(end - 2, max(end - longest, 0) - 1, -1):
                weight = vocabulary.get(word[start:end])
                if weight is not None and score[start] + weight > best:
                    best, pieces = score[start] + weight, used[start] + 1
            score.append(best)
            used.append(pieces)
        path, counts[word] = word, used[-1]
    return counts


def count_tokens(text: Column, vocabulary: dict[bytes, float]) -> Column:
    """Tokens in each text; null and empty texts have 0."""
    longest = max(map(len, vocabulary), default=1)

    def slices(texts: list[str]) -> Iterable[list[int]]:
        """Numbers of neighbouring texts with a bounded number of characters together."""
        part, size = [], 0
        for i, t in enumerate(texts):
            part.append(i)
            size += len(t)
            if size > CUT_AT_ONCE:
                yield part
                part, size = [], 0
        yield part

    known: dict[str, int] = {}
    cut = PRE_TOKEN

    @F.arrow_udf("long")
    def counted(column: pa.Array) -> pa.Array:
        find, out = regex.compile(cut).findall, []
        texts = [t or "" for t in column.to_pylist()]
        for part in slices(texts):
            found = [find(texts[i]) for i in part]
            if len(known) > KEPT_COUNTS:
                known.clear()
            new = {t.encode(): t for t in set().union(*found) if t not in known}
            known.update((new[w], n) for w, n in split_counts(new, vocabulary, longest).items())
            out += [sum(map(known.__getitem__, tokens)) for tokens in found]
        return pa.array(out, pa.int64())

    return counted(text)
