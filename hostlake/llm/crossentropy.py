"""Cross-entropy difference between a target and a background word model.

The target are some listed documents, the background all others.  Both models are made alike:
interpolated word bigrams over one vocabulary, the words of all documents, each half made
of the model of all documents, so words unknown to one side cost at most one bit more there.
A document's own counts are taken out of every model before it is scored.  So the score tells
how a text reads, not on which side it was counted.  It is the mean loss per word under the
target less that under the background: the lower, the more it reads like the target.

Counts are exact and kept by a 64-bit key for every word, context and pair, however many
there are.  Documents are dealt into chunks; a chunk sends each of its keys once to the
key's range, where the counts of all chunks are added up, and gets the sums back in the
order of its keys.  So no table of all keys is ever in one place, and a frequent word or
pair costs its range no more than one entry per chunk.  Ranges without keys of a chunk are
not sent, so there are never more rows than keys.  Each chunk gets the models' totals in one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hostlake.llm.bytetext import mix, pieces, sums, words

START = np.uint64(0x5851F42D4C957F2D)
#: The lowest bit of a key tells words from contexts and pairs.
WORD = np.uint64(1)
TOTALS = ["words", "kinds", "target_words", "target_kinds", "other_words", "other_kinds"]


def _keys(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number of every word in lower case, all different keys in order, and each word's places among them.

    The places have three rows: the word, the word before it as a context, and the pair.
    """
    of, found, done = [np.zeros(0, np.int64)], [np.zeros((3, 0), np.uint64)], 0
    for texts in pieces(column):
        now = words(texts, lower=True)
        before = np.empty_like(now.hash)
        before[1:] = now.hash[:-1]
        before[np.r_[True, now.text[1:] != now.text[:-1]][:len(before)]] = START
        found.append(np.stack([now.hash | WORD, mix(before ^ START) & ~WORD, mix(now.hash + before * np.uint64(3)) & ~WORD]))
        of.append(now.text + done)
        done += len(texts)
    keys, places = np.unique(np.concatenate(found, 1), return_inverse=True)
    return np.concatenate(of), keys, places.reshape(3, -1)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed, all highest bytes together and so on, which suits sorted and small numbers; their size before it."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    out = []
    for value in column:
        data = value.as_buffer()
        planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
        out.append(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel())
    return out


def word_chances(counts: np.ndarray, total: np.ndarray, kinds: np.ndarray, vocabulary: int, weight: float = 0.7) -> np.ndarray:
    """Probability of each word, from a model's counts of the word, of the word before as a context, and of the pair.

    The bigram has a share of ``weight`` where the context is known, the word's own count
    the rest.  Unseen words together get as much as there are different words (Witten-Bell),
    spread over a vocabulary of so many words.
    """
    (word, context, pair), kinds = counts, np.maximum(kinds, 1)
    alone = (word + kinds / max(vocabulary, 1)) / (total + kinds)
    share = np.where(context > 0, weight, 0.0)
    return share * pair / np.maximum(context, 1) + (1 - share) * alone


def own_counts(of: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How often each word, context and pair occurs in its own text."""
    code = (of * (int(places.max(initial=0)) + 1) + places).ravel()
    _, at, n = np.unique(code, return_inverse=True, return_counts=True)
    return n[at].reshape(places.shape)


def loss_differences(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", chunk_bytes: int = 1 << 22) -> DataFrame:
    """``key``, ``n_words``, ``target_loss``, ``background_loss`` (bits per word) and ``difference`` of every document.

    The target are the documents whose ``key`` is in ``target``, the background all others.  A
    text that is null or has no word has 0 words and null losses.  Copies of a text are other documents.  ``chunk_bytes`` is the
    text that one chunk holds on average, and bounds a task's memory.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    ranges = chunks // 2 + 8
    kind = documents.schema[key].dataType
    dealt = lambda by: F.pmod(F.xxhash64(by), F.lit(chunks)).alias("chunk")
    # Keys of the target travel to the chunk of their documents, so the texts are moved only once.
    listed = target.select(F.col(key).cast(kind).alias("key")).where("key is not null")
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(False).alias("listed"))
    rows = rows.select(F.when(F.col("key").isNull(), dealt("text")).otherwise(dealt("key")).alias("chunk"), "*")
    rows = rows.unionByName(listed.select(dealt("key"), "key", F.lit(None).cast("string").alias("text"), F.lit(True).alias("listed"))).groupBy("chunk")

    def in_target(table: pa.Table, own: pa.Table) -> np.ndarray:
        return pc.is_in(own["key"], value_set=table.filter(table["listed"])["key"].combine_chunks()).to_numpy()

    def count(table: pa.Table) -> pa.Table:
        chunk, own = table["chunk"][0].as_py(), table.filter(pc.invert(table["listed"]))
        near = in_target(table, own)
        of, keys, places = _keys(own["text"])
        n = np.stack([np.bincount(x.ravel(), minlength=len(keys)).astype(np.int32) for x in (places, places[:, near[of]])])
        ends = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
        used = np.flatnonzero(np.diff(ends))
        parts = [slice(ends[i], ends[i + 1]) for i in used]
        return pa.table({
            "range": used, "chunk": np.full(len(used), chunk), "keys": pa.array([_packed(keys[x]) for x in parts], pa.binary()),
            **{name: pa.array([_packed(c[x]) for x in parts], pa.binary()) for name, c in zip(("n", "near"), n)},
        })

    def add(table: pa.Table) -> pa.Table:
        sent = _unpacked(table["keys"], np.uint64)
        ends = np.cumsum([len(x) for x in sent])[:-1]
        sent = np.concatenate(sent)
        keys, places = np.unique(sent, return_inverse=True)
        del sent
        sums_of = (np.bincount(places, np.concatenate(_unpacked(table[c], np.int32)), len(keys)).astype(np.int64) for c in ("n", "near"))
        return pa.table({
            "chunk": table["chunk"], "range": table["range"],
            **{name: pa.array([_packed(x) for x in np.split(c[places], ends)], pa.binary()) for name, c in zip(("n", "near"), sums_of)},
        })

    def total(table: pa.Table) -> pa.Table:
        sent = np.concatenate(_unpacked(table["keys"], np.uint64))
        is_word = (sent & WORD).astype(bool)
        keys, places = np.unique(sent[is_word], return_inverse=True)
        n, near = (np.bincount(places, np.concatenate(_unpacked(table[c], np.int32))[is_word], len(keys)).astype(np.int64) for c in ("n", "near"))
        found = [f(x) for x in (n, near, n - near) for f in (np.sum, np.count_nonzero)]
        return pa.table({name: np.array([x], np.int64) for name, x in zip(TOTALS, found)})

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        own, totals = table.filter(pc.invert(table["listed"])), counts.filter(pc.is_null(counts["range"]))
        counts = counts.filter(pc.is_valid(counts["range"])).sort_by("range")
        of, _, places = _keys(own["text"])
        n, near = (np.concatenate([np.zeros(0, np.int64), *_unpacked(counts[c], np.int64)])[places] for c in ("n", "near"))
        mine, once, length = in_target(table, own)[of], own_counts(of, places), sums(of, None, len(own))[of]
        totals = [pc.sum(totals[c]).as_py() or 0 for c in TOTALS]
        chances = []
        for seen, inside, total, kinds in zip((n, near, n - near), (np.ones(len(of), bool), mine, ~mine), totals[::2], totals[1::2]):
            left = seen - once * inside
            alone = sums(of, (inside & (left[0] == 0)) / once[0], len(own))[of]  # words of the text that no other has
            chances.append(word_chances(left, total - length * inside, kinds - alone, totals[1]))
        close, usual = (-np.log2((side + chances[0]) / 2) for side in chances[1:])
        n_words, a, b = (sums(of, x, len(own)) for x in (None, close, usual))
        none, least = n_words == 0, np.maximum(n_words, 1)
        losses = {name: pa.array(x / least, mask=none) for name, x in (("target_loss", a), ("background_loss", b), ("difference", a - b))}
        return pa.table({key: own["key"], "n_words": n_words.astype(np.int64), **losses})

    totals = ", ".join(f"{c} long" for c in TOTALS)
    counted = rows.applyInArrow(count, "range long, chunk long, keys binary, n binary, near binary").groupBy("range")
    added = counted.applyInArrow(add, "chunk long, range long, n binary, near binary")
    overall = counted.applyInArrow(total, totals).agg(*[F.sum(c).alias(c) for c in TOTALS])
    # One row for each chunk, by thousands, so that no list of all chunks is made.
    overall = overall.select(F.expr(f"explode(sequence(0L, {(chunks - 1) // 1000}L)) as thousand"), *TOTALS)
    overall = overall.select(F.expr(f"explode(sequence(thousand * 1000, least(thousand * 1000 + 999, {chunks - 1}L))) as chunk"), *TOTALS)
    added = added.unionByName(overall, allowMissingColumns=True).groupBy("chunk")
    fields = [StructField(key, kind), StructField("n_words", LongType()), *(StructField(c, DoubleType()) for c in ("target_loss", "background_loss", "difference"))]
    return rows.cogroup(added).applyInArrow(score, StructType(fields))
