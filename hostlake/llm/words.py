"""Column expressions for words and repetition in whole texts, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def word_list(text: Column) -> Column:
    """Runs of characters other than space and \\t to \\r, in order.  Null for a null text, no words for an empty one."""
    return F.filter(F.split(text, "[ \t-\r]+"), lambda w: w != "")


def count_matching(text: Column, characters: str) -> Column:
    """How many characters of the text belong to the given character class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def settle(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed once per row.

    A generator keeps Spark from copying their expressions into later ones, where a
    function over array elements would compute them again for every element.
    """
    row = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return df.select("*", F.inline(row))


def window_hashes(words: Column, n: int) -> Column:
    """A 64-bit hash of every run of ``n`` neighbouring words."""
    at = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it stands in the result."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(windows: Column, n: int) -> Column:
    """Words inside windows of ``n`` words that occur twice or more; ``windows`` are their hashes in order.

    Sorting by hash puts equal windows side by side, so the work stays n log n for
    long texts.  Texts without a repeated window skip it.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda sorted_, i, h: F.coalesce(F.get(sorted_, i)["h"] == h, F.lit(False))
    starts = let(placed, lambda p: F.transform(p, lambda x, i: F.when(same(p, i - 1, x["h"]) | same(p, i + 1, x["h"]), x["i"])))
    covered = F.aggregate(
        F.sort_array(F.array_compact(starts)),
        F.struct(F.lit(0).alias("words"), F.lit(-n).alias("last")),
        lambda acc, i: F.struct((acc["words"] + F.least(i - acc["last"], F.lit(n))).alias("words"), i.alias("last")),
    )["words"]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)
