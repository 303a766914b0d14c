"""Positional inverted index of a corpus, and a search for test phrases in it.

The index is a Parquet table.  Each row covers a small segment of the corpus and holds,
for every word of the segment, the sorted list of places where it stands.  A phrase is
found by taking the list of its rarest word, moving it by the word's offset in the
phrase, and intersecting it with the moved lists of the other words, rarest first.
Segments are searched where they lie, so no list is ever shuffled or grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.llm.runs import Run, byte_table, word_runs

#: Words are runs of ASCII letters and digits and of non-ASCII characters, in lower case.
WORDS = byte_table("".join(c for c in map(chr, range(128)) if not c.isalnum()))
#: Longest phrase, slack included, that the index can find: texts lie this many places apart.
REACH = 64
#: Bytes of test texts that are searched for at once.  More are taken in several blocks.
BLOCK_BYTES = 16 << 20

_SEGMENT = {"rows": pa.list_(pa.int64()), "first": pa.list_(pa.int64()), "n_words": pa.list_(pa.int64()), "base": pa.list_(pa.int64()),
            "words": pa.binary(), "lists": pa.binary(), "places": pa.binary()}


class Segment(NamedTuple):
    """Posting lists: those of words[i] are places[lists[i]:lists[i + 1]]."""

    words: np.ndarray
    lists: np.ndarray
    places: np.ndarray


class Phrases(NamedTuple):
    """Word hashes of each phrase, padded to the same length, with the number of real ones and of the item."""

    words: np.ndarray
    size: np.ndarray
    item: np.ndarray


def segment_of(run: Run) -> tuple[Segment, np.ndarray]:
    """Index of a run's words, and the place of each text's first word."""
    count = np.bincount(run.text - run.texts.start, minlength=len(run.texts))
    base = REACH * np.arange(1, len(count) + 1) + np.cumsum(count) - count
    place = np.arange(len(run.hash)) + REACH * (run.text - run.texts.start + 1)
    order = np.argsort(run.hash, kind="stable")
    distinct, at = np.unique(run.hash[order], return_index=True)
    return Segment(distinct, np.append(at, len(order)), place[order]), base


def write_index(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the index of all words of whole texts to ``path``.

    Null and empty texts are in it, without words.  Every row gets a number of its own, so
    rows with a null or repeated key stay apart.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for run in word_runs(batch["text"], WORDS, repeat=REACH - 1):
                segment, base = segment_of(run)
                own = np.bincount(run.text[run.repeated:] - run.texts.start, minlength=len(run.texts))
                first = np.where(np.arange(len(own)) == 0, run.first, 0) if run.first else np.zeros(len(own), np.int64)
                rows = number + np.arange(run.texts.start, run.texts.stop)
                steps = np.diff(segment.places, prepend=0).astype(np.int32)
                values = [[rows], [first], [own], [base], [segment.words.tobytes()], [segment.lists.astype(np.int32).tobytes()], [steps.tobytes()]]
                keys = batch["key"].slice(run.texts.start, len(run.texts))
                arrays = [pa.array(v, t) for v, t in zip(values, _SEGMENT.values())]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), *arrays], ["keys", *_SEGMENT])
            number += len(batch)

    schema = f"keys array<{documents.schema[key].dataType.simpleString()}>, " + ", ".join(
        f"{name} {'binary' if t == pa.binary() else 'array<bigint>'}" for name, t in _SEGMENT.items())
    segments = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(index, schema)
    # Spark reads a row group's binary columns together, so small groups keep readers small.
    segments.write.option("parquet.block.size", str(16 << 20)).parquet(path)


def phrases_of(texts: pa.Array, window: int) -> Phrases:
    """All runs of ``window`` words of every text; a shorter text with words is one phrase."""
    words, size, item = [np.zeros((0, window), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for run in word_runs(texts, WORDS, cut=None):
        if len(run.hash) >= window:
            rows = np.lib.stride_tricks.sliding_window_view(run.hash, window)
            whole = run.text[:len(rows)] == run.text[window - 1:]
            words.append(rows[whole])
            size.append(np.full(whole.sum(), window))
            item.append(run.text[:len(rows)][whole])
        count = np.bincount(run.text - run.texts.start, minlength=len(run.texts))
        begin = np.cumsum(count) - count
        for i in np.flatnonzero((count > 0) & (count < window)):
            words.append(np.pad(run.hash[begin[i]:begin[i] + count[i]], (0, window - count[i]))[None])
            size.append(count[i:i + 1])
            item.append(np.array([run.texts.start + i]))
    return Phrases(np.concatenate(words), np.concatenate(size), np.concatenate(item))


def find(segment: Segment, phrases: Phrases, slack: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases stand: numbers of the phrases, and the first and last place of each match.

    Each word may be up to ``slack`` places away from where the phrase puts it next to its rarest word.
    """
    nothing = np.zeros(0, np.int64)
    if not len(segment.words) or not len(phrases.size):
        return nothing, nothing, nothing
    real = np.arange(phrases.words.shape[1]) < phrases.size[:, None]
    word = np.minimum(np.searchsorted(segment.words, phrases.words), len(segment.words) - 1)
    known = np.flatnonzero(((segment.words[word] == phrases.words) | ~real).all(axis=1))
    word, real = word[known], real[known]
    length = np.where(real, np.diff(segment.lists)[word], np.iinfo(np.int64).max)
    order = np.argsort(length, axis=1, kind="stable")
    # Candidates: every place of each phrase's rarest word, moved back to where the phrase would start.
    rarest, count = order[:, :1], np.take_along_axis(length, order[:, :1], 1)[:, 0]
    match = np.repeat(np.arange(len(known)), count)
    within = np.arange(len(match)) - np.repeat(np.cumsum(count) - count, count)
    first = last = segment.places[segment.lists[np.take_along_axis(word, rarest, 1)[:, 0]][match] + within]
    start = first - rarest[match, 0]
    # One sorted array serves as all lists at once: places of word i follow from i * width on.
    width = int(segment.places.max()) + 2 * REACH
    listed = np.repeat(np.arange(len(segment.words)), np.diff(segment.lists)) * width + segment.places
    for step in range(1, order.shape[1]):
        if not len(match):
            break
        column = order[match, step]
        needed = real[match, column]
        base = word[match, column] * width
        place = np.minimum(np.searchsorted(listed, base + np.maximum(start + column - slack, 0)), len(listed) - 1)
        place = listed[place] - base
        found = (place >= start + column - slack) & (place <= start + column + slack)
        first, last = np.where(needed, np.minimum(first, place), first), np.where(needed, np.maximum(last, place), last)
        keep = found | ~needed
        match, start, first, last = match[keep], start[keep], first[keep], last[keep]
    return known[match], first, last


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[pa.Table]:
    """The test items in blocks of bounded size."""
    items = items.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).toArrow()


def search(spark: SparkSession, path: str, items: DataFrame, key: str = "item_id", text: str = "text",
           window: int = 10, slack: int = 0) -> DataFrame:
    """Which words of the indexed documents lie in a phrase of ``window`` words that a test item has too.

    Returns one row per indexed row: ``key``, ``n_words``, ``spans`` (first and last word of each
    stretch of matches, counted from 0, sorted and apart) and ``items`` (sorted keys of the items found,
    as strings).  ``slack`` = 0 finds exact phrases, more finds words near one another.  An item
    of fewer words is one phrase.  Null texts have no words; an item without a key marks words but is not listed.
    """
    if window + 2 * slack >= REACH:
        raise ValueError(f"window and twice the slack must stay below {REACH}")
    index = spark.read.parquet(path)
    key_type = index.schema["keys"].dataType.elementType.simpleString()
    schema = f"key {key_type}, row bigint, n_words bigint, spans array<struct<first: bigint, last: bigint>>, items array<string>"

    def searcher(block: pa.Table | None):
        phrases = phrases_of(block["text"], window) if block else Phrases(np.zeros((0, window), np.uint64), *[np.zeros(0, np.int64)] * 2)
        names = block["key"].to_pylist() if block else []

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
                get = lambda name, t: np.frombuffer(row[name][0].as_buffer(), t)
                rows, begin, own, base = (row[name].flatten().to_numpy() for name in ("rows", "first", "n_words", "base"))
                segment = Segment(get("words", np.uint64), get("lists", np.int32).astype(np.int64), np.cumsum(get("places", np.int32), dtype=np.int64))
                match, first, last = find(segment, phrases, slack)
                spans, items = [[] for _ in rows], [set() for _ in rows]
                doc = np.searchsorted(base, first, "right") - 1
                for d, item in set(zip(doc.tolist(), phrases.item[match].tolist())):
                    items[d].add(names[item])
                for d, a, b in stretches(doc, first, last):
                    spans[d].append({"first": a - int(base[d]) + int(begin[d]), "last": b - int(base[d]) + int(begin[d])})
                columns = [row["keys"].flatten(), pa.array(rows), pa.array(own), spans, [sorted(x - {None}) for x in items]]
                yield pa.RecordBatch.from_arrays([
                    *columns[:3], pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), pa.array(columns[4], pa.list_(pa.string())),
                ], ["key", "row", "n_words", "spans", "items"])

        return run

    found = [index.mapInArrow(searcher(block), schema).withColumn("block", F.lit(i)) for i, block in enumerate(_blocks(items, key, text))]
    found = found or [index.mapInArrow(searcher(None), schema).withColumn("block", F.lit(0))]
    parts = found[0]
    for more in found[1:]:
        parts = parts.unionByName(more)
    # A row of the corpus comes back once per block, and once more per cut of a long text.
    merged = parts.groupBy("row").agg(
        F.first("key").alias("key"), F.count("*").alias("parts"), F.sum(F.when(F.col("block") == 0, F.col("n_words"))).alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.select("key", "n_words", F.when(F.col("parts") > 1, joined("spans")).otherwise(F.col("spans")).alias("spans"), "items")


def stretches(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Matches of each document merged where they touch or overlap."""
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], np.maximum.accumulate(last[order])  # places rise from text to text
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (first[1:] > last[:-1] + 1))[:len(doc)])
    return zip(doc[new].tolist(), first[new].tolist(), last[np.append(new[1:], len(doc)) - 1].tolist()) if len(new) else iter(())


def joined(spans: str):
    """Sorted spans merged where they touch or overlap."""
    def add(done, span):
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when(last["last"] + 1 >= span["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.slice(spans, 2, F.greatest(F.size(spans) - 1, F.lit(0))), F.slice(spans, 1, 1), add)
