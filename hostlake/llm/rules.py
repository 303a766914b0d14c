"""Quality rules: repetition statistics of texts and decision lists learned from labelled ones.

A decision list is an ordered list of rules; each rejects texts that meet all its
thresholds.  Rules are learned by sequential covering: conditions are added while
they raise the information gain on one part of the labelled texts, taken away again
while that helps on the other part, and texts a rule catches are set aside before the
next rule is grown.  The result is one Spark expression and can be read by a person.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.llm.words import count_matching, repeated_words, settle, window_hashes, word_list

WINDOW = 5

#: What rules may look at, from the columns of ``text_statistics``.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "characters_per_word": "word_chars / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


def text_statistics(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts per text: words, characters in words, symbols, repeated lines and words, capitals.

    Keeps the columns named in ``keep``.  A null text counts as one without words.
    """
    rows = documents.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = settle(rows, _words=word_list(F.col("_text")), _lines=F.filter(F.split("_text", "\n"), lambda x: F.regexp_like(x, F.lit("[^ \t-\r]"))))
    rows = settle(rows, _windows=window_hashes(F.col("_words"), WINDOW))
    return rows.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", "[ \t-\r]+", "")).cast("long").alias("word_chars"),
        count_matching(F.col("_text"), "#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_windows"), WINDOW).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        count_matching(F.col("_text"), r"\p{Lu}").cast("long").alias("n_capitals"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
    )


class Condition(NamedTuple):
    """``feature`` is above (or not above) ``limit``."""

    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.limit if self.above else value <= self.limit


def rejecting_rule(rules: list[list[Condition]]) -> Column:
    """Number (from 1) of the first rule that rejects a text; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        out = F.when(met, F.lit(number)).otherwise(out)
    return out


def learn_rules(statistics: DataFrame, bad: str, levels: int = 24, labelled_texts: int = 20_000, max_rules: int = 12, precision: float = 0.9) -> list[list[Condition]]:
    """Learn rules that reject texts whose boolean column ``bad`` is true.

    ``statistics`` has the columns of ``text_statistics``; rows with a null label are
    left out.  Spark turns each feature into one of ``levels`` equally filled levels
    and counts good and bad texts per combination; covering works on these counts.  At
    most about ``labelled_texts`` rows, picked by a hash of the statistics, take part,
    which bounds the combinations.  A rule must hold ``precision`` on both parts.
    Without labelled rows of both kinds the list is empty and rejects nothing.
    """
    names = list(FEATURES)
    rows = statistics.where(F.col(bad).isNotNull()).select(F.col(bad).alias("bad"), *[F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()])
    probabilities = [k / levels for k in range(1, levels)] + [0.97, 0.985, 0.995]
    # Quantiles are taken within each kind, so that a rare kind gets its own, and cut points half-way between them.
    cuts = rows.groupBy("bad").agg(F.count("*").alias("n"), *[F.percentile_approx(n, probabilities, 2000).alias(n) for n in names]).collect()
    total = sum(r.n for r in cuts)
    if len(cuts) < 2:
        return []
    values = {n: sorted({x for r in cuts for x in r[n]}) for n in names}
    limits = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in values.items()}
    below = lambda value: lambda cut: cut < value
    level = {n: F.size(F.filter(F.array(*[F.lit(x) for x in limits[n]]), below(F.col(n)))) for n in names}
    pick = F.pmod(F.xxhash64(*names), F.lit(1 << 20))
    cells = rows.where(pick < int(min(1.0, labelled_texts / total) * (1 << 20)) + 1).groupBy(
        *[c.alias(n) for n, c in level.items()], F.pmod(pick, F.lit(3)).alias("part")
    ).agg(F.sum(F.col("bad").cast("int")).alias("bad"), F.count("*").alias("n")).collect()
    x = np.array([[r[n] for n in names] for r in cells])
    hits, n, grow = np.array([r.bad for r in cells], float), np.array([r.n for r in cells], float), np.array([r.part for r in cells]) > 0
    tests = [(j, above, k) for j, name in enumerate(names) for k in range(len(limits[name])) for above in (True, False)]
    table = np.array([(x[:, j] > k) == above for j, above, k in tests])
    rules, left = [], np.ones(len(n), bool)
    while len(rules) < max_rules:
        rule = _prune(_grow(table, hits, n, left & grow), table, hits, n, left & ~grow)
        met = left & table[rule].all(0)
        if not rule or any(hits[part].sum() < precision * n[part].sum() for part in (met & grow, met & ~grow)) or hits[met & grow].sum() < 3:
            break
        rules.append([Condition(names[j], above, limits[names[j]][k]) for j, above, k in (tests[t] for t in rule)])
        left &= ~met
    return rules


def _grow(table: np.ndarray, hits: np.ndarray, n: np.ndarray, rows: np.ndarray) -> list[int]:
    """Add the condition with the highest information gain until only bad texts are left or nothing is gained."""
    rule: list[int] = []
    while (p := hits[rows].sum()) < (all_ := n[rows].sum()) and p > 0 and len(rule) < 5:
        kept, of = table[:, rows] @ hits[rows], table[:, rows] @ n[rows]
        gain = kept * (np.log2(np.maximum(kept, 1e-9) / np.maximum(of, 1e-9)) - np.log2(p / all_))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9:
            break
        rule.append(best)
        rows = rows & table[best]
    return rule


def _prune(rule: list[int], table: np.ndarray, hits: np.ndarray, n: np.ndarray, rows: np.ndarray) -> list[int]:
    """Drop last conditions while the share of bad less good texts does not fall on rows the rule has not seen."""
    def worth(part: list[int]) -> float:
        met = rows & table[part].all(0)
        return (2 * hits[met].sum() - n[met].sum()) / max(n[met].sum(), 1)

    while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
        rule = rule[:-1]
    return rule
