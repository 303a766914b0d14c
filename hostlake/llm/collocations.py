"""Collocations: phrases whose words keep company far more often than their parts meet others.

Phrases are counted in a shallow trie of word ids.  Below its few levels, whole groups of
phrases share one hash container; a container that grows too large bursts into a trie node
with smaller containers.  When a task's trie is full, its largest subtrees are spilled as
sorted runs, and Spark merges all runs of the same word-id prefix in one partition.

A phrase is no more frequent than any part of it, so phrases are counted by rising length
and only where all pairs of neighbours are frequent enough.  What is frequent is told by a
bit table of fixed size.  Its false hits cost work but change no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlake.llm.bits import bit_table, may_hold
from hostlake.llm.bytetext import mix
from hostlake.llm.runs import Run, byte_table, word_runs
from hostlake.session import new_work_dir

#: Phrases end at these characters; words are what lies between them, spaces and tabs.
ENDS = ".,;:!?\n\v\f\r"
WORDS = byte_table(ENDS + " \t")
BREAKS = np.isin(np.arange(256), list(ENDS.encode()))

#: A node has 2**6 children.  A container bursts at so many phrases, and a trie spills at so many.
CHILD_BITS, BURST, FULL = 6, 1 << 16, 1 << 21
LONGEST = 4


def fold(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal rows."""
    key = ids[:, 0]
    for column in ids.T[1:]:
        key = mix(key + column * np.uint64(3))
    order = np.argsort(key, kind="stable")
    ids, key = ids[order], key[order]
    # Rows with the same key are compared in full: different ones never share a count.
    new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1]).any(axis=1))[:len(key)])
    return ids[new], np.add.reduceat(counts[order], new) if len(new) else counts[:0]


class Node:
    """A container of phrases, or after bursting a trie node with children by the next word's id."""

    def __init__(self, depth: int) -> None:
        self.depth, self.rows, self.folded = depth, 0, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.children: list[Node] | None = None

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        if not len(ids):
            return
        if self.children is None:
            self.parts.append((ids, counts))
            self.rows += len(ids)
            if self.rows > 2 * max(self.folded, BURST // 8):
                self.settle()
            return
        child = (ids[:, self.depth] >> np.uint64(64 - CHILD_BITS)).astype(np.uint8)
        order = np.argsort(child, kind="stable")
        ends = np.searchsorted(child[order], np.arange(len(self.children) + 1))
        for node, lo, hi in zip(self.children, ends, ends[1:]):
            node.add(ids[order[lo:hi]], counts[order[lo:hi]])
        self.rows = sum(node.rows for node in self.children)

    def settle(self) -> None:
        """Fold what was added since the last time, and burst if too much is left."""
        ids, counts = fold(*map(np.concatenate, zip(*self.parts)))
        self.parts, self.rows, self.folded = [(ids, counts)], len(ids), len(ids)
        if self.rows > BURST and self.depth < ids.shape[1]:
            self.parts, self.children = [], [Node(self.depth + 1) for _ in range(1 << CHILD_BITS)]
            self.add(ids, counts)

    def leaves(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.children is None:
            yield from self.parts
        else:
            for node in self.children:
                yield from node.leaves()

    def spill(self) -> tuple[np.ndarray, np.ndarray]:
        """Empty the subtree into one run sorted by word ids."""
        ids, counts = fold(*map(np.concatenate, zip(*self.leaves())))
        self.__init__(self.depth)
        order = np.lexsort(ids.T[::-1])
        return ids[order], counts[order]


class PhraseTrie:
    """Counts of phrases of one length, in bounded memory."""

    def __init__(self) -> None:
        self.root = Node(0)

    def add(self, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count phrases; yields the runs that had to be spilled."""
        if len(ids):
            self.root.add(*fold(ids, np.ones(len(ids), np.int64)))
        while self.root.rows > FULL:
            subtrees = self.root.children or [self.root]
            yield as_batch(*max(subtrees, key=lambda node: node.rows).spill())
            self.root.rows = sum(node.rows for node in subtrees)

    def rest(self) -> Iterator[pa.RecordBatch]:
        for node in self.root.children or [self.root]:
            if node.rows:
                yield as_batch(*node.spill())


def as_batch(ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows of prefix, phrase (eight bytes per word id) and count."""
    width = 8 * ids.shape[1]
    ends = pa.py_buffer(np.arange(0, width * len(ids) + 1, width, dtype=np.int32))
    phrase = pa.Array.from_buffers(pa.binary(), len(ids), [None, ends, pa.py_buffer(ids.astype(">u8").tobytes())])
    prefix = ((ids[:, 0] >> np.uint64(54)) << np.uint64(10)) | (ids[:, 1] >> np.uint64(54))
    return pa.RecordBatch.from_arrays([pa.array(prefix.astype(np.int32)), phrase, pa.array(counts)], ["prefix", "phrase", "n"])


def word_ids(run: Run, langs: np.ndarray) -> np.ndarray:
    """Ids of a run's words.  The same word has another id in each language."""
    return mix(run.hash ^ langs[run.text])


def table_value(ids: np.ndarray) -> np.ndarray:
    """What stands for each row of ids in a table of frequent phrases: a weighted sum of their low halves."""
    return ((ids & np.uint64(0xFFFFFFFF)) * np.arange(1, 2 * ids.shape[1], 2, dtype=np.uint64)).sum(axis=1)


def frequency_table(frequent: DataFrame, words: int) -> np.ndarray:
    """Bit table of the frequent phrases of so many words."""
    low = lambda i: F.conv(F.hex(F.substring("phrase", 8 * i + 5, 4)), 16, 10).cast("long")
    return bit_table(frequent, sum((low(i) * (2 * i + 1) for i in range(words)), F.lit(0).cast("long")))


def _runs(batches: Iterator[pa.RecordBatch], repeat: int = 0) -> Iterator[tuple[Run, np.ndarray]]:
    for batch in batches:
        langs = batch["lang"].to_numpy(zero_copy_only=False).view(np.uint64)
        for run in word_runs(batch["text"], WORDS, BREAKS, repeat):
            yield run, word_ids(run, langs)


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, phrase, word, n`` of all words, where ``phrase`` is the word's id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, ids in _runs(iter([batch])):
                distinct, at, n = np.unique(ids, return_index=True, return_counts=True)
                begin, size = run.words.start[at], run.words.end[at] - run.words.start[at]
                ends = np.append(0, np.cumsum(size))
                where = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
                text = pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(run.data[where].tobytes())
                yield pa.RecordBatch.from_arrays([
                    batch["name"].take(pa.array(run.text[at])), pa.array(distinct.view(np.int64)),
                    pa.Array.from_buffers(pa.string(), len(at), [None, *text]), pa.array(n),
                ], ["lang", "id", "word", "n"])

    counts = texts.mapInArrow(count, "lang string, id bigint, word string, n bigint").groupBy("lang", "id", "word").agg(F.sum("n").alias("n"))
    return counts.select("lang", F.unhex(F.lpad(F.hex("id"), 16, "0")).alias("phrase"), "word", "n")


def count_phrases(texts: DataFrame, lengths: range, table: np.ndarray, table_words: int, least: int) -> DataFrame:
    """Phrases of the given lengths with at least ``least`` occurrences, overlapping ones included.

    Only phrases whose runs of ``table_words`` words are all in the table are counted.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = {k: PhraseTrie() for k in lengths}
        for run, ids in _runs(batches, repeat=lengths[-1] - 1):
            view = lambda k: np.lib.stride_tricks.sliding_window_view(ids, k)
            if len(ids) < lengths[0]:
                continue
            known = may_hold(shared.value, table_value(view(table_words)))
            for k, trie in tries.items():
                if len(ids) < k:
                    continue
                starts = len(ids) - k + 1
                ok = run.part[:starts] == run.part[k - 1:]
                for i in range(k - table_words + 1):
                    ok &= known[i:i + starts]
                ok[:max(run.repeated - k + 1, 0)] = False  # counted in the run before
                yield from trie.add(view(k)[ok])
        for trie in tries.values():
            yield from trie.rest()

    runs = texts.mapInArrow(count, "prefix int, phrase binary, n bigint")
    return runs.repartition("prefix").groupBy("prefix", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("prefix")


def _part(phrase: str, first: Column | int, words: Column | int) -> Column:
    """Some of a phrase's words, from number ``first`` on."""
    return F.substring(phrase, F.lit(first) * 8 + 1, F.lit(words) * 8)


def score_cuts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """For each phrase of two or more words, its weakest cut: ``lang, phrase, a, l, r, score``.

    A cut's score is 2,000,000 times the phrase's count over the summed counts of its two parts,
    rounded down.  Ties go to the cut with the shorter first part.
    """
    size = F.octet_length("phrase") / 8
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), (size - 1).cast("int"))).alias("k"))
    cuts = cuts.select("phrase", "a", "k", _part("phrase", 0, F.col("k")).alias("left"), F.expr("substring(phrase, 8 * k + 1)").alias("right"))
    known = words.select("phrase", "n", "lang").unionByName(phrases.select("phrase", "n", F.lit(None).cast("string").alias("lang")))
    cuts = cuts.join(known.select(F.col("phrase").alias("left"), F.col("n").alias("l"), "lang"), "left")
    cuts = cuts.join(known.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr("cast(a as decimal(28,0)) * 2000000 div (cast(l as decimal(28,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("phrase", "a").agg(weakest, F.max("lang").alias("lang")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def parts_of_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that stand inside a longer one with at least ``percent`` of their occurrences."""
    size = (F.octet_length("phrase") / 8).cast("int")
    longer = phrases.where(size > 2).select("phrase", "n", size.alias("size"))
    inner = longer.withColumn("k", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("k"))))
    most = inner.groupBy(_part("phrase", F.col("at"), F.col("k")).alias("phrase")).agg(F.max("n").alias("most"))
    return phrases.join(most, "phrase").where(F.col("most").cast("decimal(28,0)") * 100 >= F.col("n").cast("decimal(28,0)") * percent).select("phrase")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000, percent: int = 80) -> DataFrame:
    """The strongest phrases of two to four words of each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's count, those of the two parts of
    its weakest cut, all words of the language, and the cut's score (see ``score_cuts``).  Phrases have
    at least ``least`` occurrences, and none lies inside a longer one that has ``percent`` of them.
    Ranks go by score, count and the phrase's bytes.  A null text has no words; a null language is ``und``.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "collocations")
    name = F.coalesce(F.col(lang), F.lit("und"))
    texts = documents.select(F.col(text).alias("text"), name.alias("name"), F.xxhash64(name).alias("lang"))

    def kept(df: DataFrame, folder: str) -> DataFrame:
        df.write.parquet(f"{work}/{folder}")
        return spark.read.schema(df.schema).parquet(f"{work}/{folder}")

    words = kept(count_words(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least)
    pairs = kept(count_phrases(texts, range(2, 3), frequency_table(words, 1), 1, least), "pairs")
    longer = kept(count_phrases(texts, range(3, LONGEST + 1), frequency_table(pairs, 2), 2, least), "longer")
    phrases = pairs.unionByName(longer)
    scored = score_cuts(phrases, words).join(parts_of_longer(phrases, percent), "phrase", "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    ids = F.sequence(F.lit(0), (F.octet_length("phrase") / 8 - 1).cast("int"))
    spelled = scored.select("phrase", F.explode(ids).alias("at")).withColumn("id", _part("phrase", F.col("at"), 1))
    spelled = spelled.join(words.select(F.col("phrase").alias("id"), "word"), "id").groupBy("phrase").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("spelled"))
    ranked = scored.join(spelled, "phrase").select("lang", F.col("spelled").alias("phrase"), "a", "l", "r", "score")
    ranked = ranked.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
