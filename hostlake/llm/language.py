"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to ``order`` bytes with frozen
counts.  A byte seen after its context costs -log2(n / (T + q)) bits, where T is
the context's count and q the number of different bytes seen after it; a byte not
seen there pays the escape -log2(q / (T + q)) and is priced in the next shorter
context, down to one of 256 equal byte values.  The language whose tree gives the
shortest code wins.  As counts do not change while scoring, the price of each byte
depends on its context alone, so the trees are flattened into sorted price tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.llm.bytetext import Texts, pieces, sums

UNKNOWN = "und"


@dataclass
class ContextTrees:
    """Price tables of all languages: per context length the byte strings seen, and bits per language."""

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Bits that each text takes (rows) under each language's tree (columns)."""
        codes, owner = _codes(texts, len(self.grams) - 1), texts.owner()
        out = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.grams) - 1, -1, -1):
            at, found = _find(self.grams[k], codes)
            for j in range(len(self.languages)):
                out[:, j] += sums(owner[found], self.bits[k][at[found], j], len(texts))
            codes, owner = codes[~found], owner[~found]
            if k:
                at, found = _find(self.contexts[k], codes >> np.uint64(8))
                for j in range(len(self.languages)):
                    out[:, j] += sums(owner[found], self.escapes[k][at[found], j], len(texts))
                codes = codes & np.uint64((1 << 8 * k) - 1)
        out += 8.0 * sums(owner, None, len(texts))[:, None]
        return out


def _codes(texts: Texts, order: int) -> np.ndarray:
    """Each byte and the ``order`` bytes before it as one number, the byte itself lowest.  A text starts after zeros."""
    data = texts.data.astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(texts.offsets[:-1], np.diff(texts.offsets))
    code = data.copy()
    for k in range(1, order + 1):
        before = np.zeros_like(data)
        before[k:] = data[:-k]
        before[place < k] = 0
        code |= before << np.uint64(8 * k)
    return code


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each code in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, codes), max(len(table) - 1, 0))
    return at, table[at] == codes if len(table) else np.zeros(len(codes), bool)


def grow(languages: list[str], language: np.ndarray, code: np.ndarray, count: np.ndarray, order: int) -> ContextTrees:
    """Trees from counts of (language number, bytes of the longest context and the next byte)."""
    m, trees = len(languages), ContextTrees(languages, [], [], [], [])
    for k in range(order + 1):
        short = code & np.uint64((1 << 8 * (k + 1)) - 1)
        grams, at = np.unique(short, return_inverse=True)
        n = np.zeros((len(grams), m))
        np.add.at(n, (at, language), count)
        # Strings end in the next byte, so it is dropped from the context and kept in the shorter string.
        contexts, of = np.unique(grams >> np.uint64(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), m))
        np.add.at(total, of, n)
        np.add.at(kinds, of, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            seen = -np.log2(n / (total[of] + kinds[of]))
        lower = trees.bits[k - 1][np.searchsorted(trees.grams[k - 1], grams & np.uint64((1 << 8 * k) - 1))] if k else 8.0
        trees.grams.append(grams)
        trees.bits.append(np.where(n > 0, seen, escape[of] + lower).astype(np.float32))
        trees.contexts.append(contexts)
        trees.escapes.append(escape.astype(np.float32))
    return trees


def fit_languages(documents: DataFrame, text: str = "text", language: str = "lang", order: int = 3, texts_per_language: int = 400) -> ContextTrees:
    """Grow trees from about ``texts_per_language`` texts of every language, picked by a hash of the text.

    Copies of a text count once, so that one much-copied text is not taken for its language.
    The bound keeps the trees' size fixed however large the corpus is; all texts of a
    language with fewer are used.  Rows without text or language are left out.  With
    no usable row the model knows no language and answers ``und`` everywhere.
    """
    rows = documents.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null and text <> ''")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], [np.zeros(0, np.uint64)], [np.zeros((0, 0), np.float32)], [np.zeros(0, np.uint64)], [np.zeros((0, 0), np.float32)])
    table = F.create_map(*[F.lit(x) for kv in ((lang, min(1.0, texts_per_language / sizes[lang])) for lang in languages) for x in kv])
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < table[F.col("lang")] * (1 << 20)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.searchsorted(languages, batch.column(1).to_pylist())
            done = 0
            for texts in pieces(batch.column(0)):
                own = number[done:done + len(texts)]
                done += len(texts)
                code, of = _codes(texts, order), own[texts.owner()]
                for j in np.unique(own):
                    grams, n = np.unique(code[of == j], return_counts=True)
                    yield pa.record_batch([pa.array(np.full(len(grams), j, np.int32)), pa.array(grams.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counts = rows.mapInArrow(count, "lang int, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return grow(languages, counts["lang"].to_numpy(), counts["gram"].to_numpy().astype(np.uint64), counts["n"].to_numpy(), order)


def identify(text: Column, trees: ContextTrees) -> Column:
    """Struct of ``language``, ``score`` (its posterior, languages equally likely before) and ``bits_per_byte``.

    A null text and a text without any letter get ``und`` with score 0.  Ties go to
    the first language in alphabetical order.
    """
    kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])

    @F.arrow_udf("struct<language:string, score:double, bits_per_byte:double>")
    def scored(column: pa.Array) -> pa.Array:
        best, score, rate = [], [], []
        for texts in pieces(column):
            bits = trees.code_lengths(texts)
            first = bits.argmin(1)
            least = bits[np.arange(len(bits)), first]
            best.append(first)
            score.append(1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1))
            rate.append(least / np.maximum(np.diff(texts.offsets), 1))
        joined = [np.concatenate(x) if x else np.zeros(0) for x in (best, score, rate)]
        names = pa.array(trees.languages, pa.string()).take(pa.array(joined[0].astype(np.int64)))
        return pa.StructArray.from_arrays([names, pa.array(joined[1]), pa.array(joined[2])], fields=list(kind))

    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    if not trees.languages:
        return nothing
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), scored(text)).otherwise(nothing)


def rate_limits(found: DataFrame, language: str = "lang", answer: str = "found") -> dict[str, float]:
    """Per language, the ``bits_per_byte`` above which a text is not in it, though its tree is the nearest.

    ``found`` has the ``identify`` struct in the column ``answer``.  The limit is twice what 95 % of the texts
    labelled with the language and identified as it stay under, so short and unusual texts pass
    and a few wrong labels do not move it.
    """
    right = found.where(F.col(f"{answer}.language") == F.col(language))
    return {r.lang: 2 * r.rate for r in right.groupBy(F.col(language).alias("lang")).agg(F.percentile_approx(f"{answer}.bits_per_byte", 0.95).alias("rate")).collect()}
