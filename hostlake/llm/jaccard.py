"""Exact Jaccard self-join of texts on word shingles, with PartEnum signatures.

Sets are grouped into bands of similar size.  Two sets of one band that are similar
enough differ in at most k shingles, so if shingles are dealt into n1 groups by hash,
some group has at most k2 differences, and of its n2 parts some n2 - k2 have none.
Every such choice of parts gives one signature, a hash of the shingles in it: similar
sets share signatures for certain.  Equal sets are one node from the
start, however many texts have them.

Nodes that share a signature are compared with one of them, the hub, not with each
other, so a group of near copies costs as much as its size.  Pairs whose nodes are
not connected after that and could still be linked are found through their rarest
shingles and compared exactly, so no link between groups is lost.  Random small parties
go first: they connect most of a large group, and few pairs are left for the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.llm.bits import bit_table, may_hold
from hostlake.llm.bytetext import Texts, mix, pieces, sums, words
from hostlake.session import new_work_dir

#: Bands of set sizes grow by this factor, or by a little more than 1 / similarity where that is greater:
#: partners then lie in neighbouring bands.
BAND = 1.5
#: Nodes with a rare shingle in common meet in parties of about this size, this many times, before all that are still apart are compared.
PARTY, TURNS = 16, 2

_ID = np.uint64(52)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text number, 52-bit hash), sorted.

    Letters A-Z count as a-z.  A text with fewer words than ``size`` has them all as its one shingle.
    """
    found = words(texts, lower=True)
    n, total = len(found.hash), sums(found.text, None, len(texts))
    hashes = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    place = np.arange(n) - (np.cumsum(total) - total)[found.text]
    out = np.zeros(n, np.uint64)
    for k in range(size):
        inside = place + k < total[found.text]
        out = mix(out * np.uint64(3) + np.where(inside, hashes[k:k + n], np.uint64(0)) + np.uint64(k + 1))
    starts = (place == 0) | (place + size <= total[found.text])
    key = np.sort(found.text[starts].astype(np.uint64) << _ID | out[starts] >> (np.uint64(64) - _ID))
    key = key[np.r_[True, key[1:] != key[:-1]][:len(key)]]
    return (key >> _ID).astype(np.int64), key & np.uint64((1 << 52) - 1)


def _set_hash(text: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(n, np.uint64)
    np.add.at(total, text, mix(shingle))
    return mix(total).astype(np.int64)


class PartEnum:
    """Signature scheme for a Jaccard similarity of ``percent`` / 100 or more.

    There are more groups of parts than one clean one would take, so that similar sets
    share not one but ``least`` signatures, and sets that share a passage only are told
    apart by their number.
    """

    def __init__(self, percent: int, parts: int = 2, spared: int = 1, longest: int = 1 << 40):
        self.percent, self.parts, self.choices = percent, parts, list(combinations(range(parts), parts - spared))
        tops = [1]
        while tops[-1] < longest:
            tops.append(int(tops[-1] * max(BAND, 101 / percent)) + 1)
        self.tops = np.array(tops)
        differences = 2 * self.tops * (100 - percent) // (100 + percent)
        self.groups = np.where(differences, differences // (spared + 1) + 3 + differences // 8, 0)
        # d differences in one group spoil all choices but those among its other parts.
        spoiled = max((len(self.choices) - comb(parts - d, parts - spared)) / d for d in range(1, spared + 2))
        self.least = np.floor(len(self.choices) * self.groups - spoiled * differences + 1e-9).astype(np.int64)

    def signatures(self, text: np.ndarray, shingle: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, band, signature) of each set, in its own band and, where a larger partner may be in it, the next.

        Bands in which only equal sets are similar have none.
        """
        size = sums(text, None, n)
        own = np.searchsorted(self.tops, size)
        above = np.searchsorted(self.tops, size * 100 // self.percent)
        owners, bands, out = [], [], []
        for band, wanted in ((own, size > 0), (above, above > own)):
            groups = np.where(wanted, self.groups[band], 0)
            cells = np.concatenate([[0], np.cumsum(groups * self.parts)])
            used = groups[text] > 0
            part = mix(shingle[used] ^ np.uint64(0x1234567)) % (groups[text[used]] * self.parts).astype(np.uint64)
            total = np.zeros(cells[-1], np.uint64)
            np.add.at(total, cells[text[used]] + part.astype(np.int64), mix(shingle[used] + np.uint64(99)))
            total, of = total.reshape(-1, self.parts), np.repeat(np.arange(n), groups)
            group = np.arange(len(of)) - np.repeat(np.cumsum(groups) - groups, groups)
            for number, choice in enumerate(self.choices):
                together = mix(((band[of] << 40) + group * len(self.choices) + number).astype(np.uint64))
                for c in choice:
                    together = mix(together + total[:, c])
                owners.append(of)
                bands.append(band[of])
                out.append(together)
        return np.concatenate(owners), np.concatenate(bands), np.concatenate(out)


def _kept(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared work folder and read back, so that a lost executor costs no recomputation."""
    path = f"{new_work_dir(df.sparkSession, 'jaccard')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for all nodes in links (``a``, ``b``).

    Each round takes the least label of a node's neighbours and then that label's own
    label, so long chains shorten by half.
    """
    links = _kept(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        labels = _kept(labels, "labels")
        near = links.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("to"))
        after = lower.join(labels.select(F.col("node").alias("to"), F.col("component").alias("next")), "to")
        after = _kept(after.select("node", "before", F.least("to", "next").alias("component")), "labels")
        if after.where("component <> before").isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two arrays of distinct shingles have a Jaccard similarity of ``percent`` / 100 or more."""
    both = F.size(F.array_intersect(a, b)).cast("long")
    return both * 100 >= (F.size(a) + F.size(b) - both) * percent


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar.

    Sets that differ too much already in the part of their shingles whose hash ends in
    0 are dropped before whole sets are sent.
    """
    def beside(df: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            own = sets.select(F.col("node").alias(side), F.size("shingles").alias(f"size_{side}"), F.col(column).alias(f"of_{side}"))
            df = df.join(own, side)
        return df

    apart = "size(of_a) + size(of_b) - 2 * size(array_intersect(of_a, of_b))"
    near = beside(pairs.select("a", "b"), "some").where(f"({apart}) * {100 + percent}L <= (size_a + size_b) * {100 - percent}L").select("a", "b")
    return beside(near, "shingles").where(similar(F.col("of_a"), F.col("of_b"), percent)).select("a", "b")


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that are in different components; a node without links is its own."""
    for side in ("a", "b"):
        named = labels.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}"))
        pairs = pairs.join(named, side, "left").withColumn(f"in_{side}", F.coalesce(f"in_{side}", side))
    return pairs.where("in_a <> in_b")


def _rare_shingles(contested: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each contested node: ``node``, ``size`` of its set, ``place`` and ``shingle``.

    Similar sets of sizes s and t have at least o = (s + t) * percent / (100 + percent)
    shingles in common, so with shingles in one order for all, rarest first, they share
    one among the first s - o + 1 of one and t - o + 1 of the other.
    """
    own = sets.join(contested, "node", "left_semi")
    single = own.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    count = own.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("uses"))
    ordered = single.join(count, "shingle").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("order"))
    first = F.expr(f"slice(order, 1, size - cast(ceil(size * {percent} / 100) as int) + 1)")
    return ordered.select("node", "size", F.posexplode(first).alias("place", "x")).where("x.uses > 1").select("node", "size", "place", "x.shingle")


def _rare_pairs(rare: DataFrame, labels: DataFrame, percent: int, turn: int | None = None) -> DataFrame:
    """Pairs of nodes in different components that share one of their rarest shingles.

    With a ``turn``, the nodes of a shingle meet only in random small parties, other ones
    each turn, so their pairs are as many as the nodes.  Without it, all pairs come; a
    shingle's largest component then meets the others but not itself.
    """
    named = rare.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    party = F.lit(0) if turn is None else F.pmod(F.xxhash64("node", "shingle", F.lit(turn)), F.ceil(F.col("uses") / PARTY))
    named = named.withColumn("party", party.cast("long"))
    others = named
    if turn is None:
        shares = named.groupBy("shingle", "component").agg(F.count("*").alias("n"))
        largest = shares.groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("components"))
        others = named.join(largest.where("components > 1"), "shingle").where("component <> largest")
    a, b = (df.select(*[F.col(c).alias(f"{c}_{s}") for c in ("node", "size", "place", "component")], "shingle", "party") for df, s in ((named, "a"), (others, "b")))
    need = f"ceil((size_a + size_b) * {percent} / {100 + percent})"
    near = a.join(b, ["shingle", "party"]).where(f"component_a <> component_b and place_a <= size_a - {need} and place_b <= size_b - {need}")
    return near.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def jaccard_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, percent: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` per row: the least key reachable through similar texts.

    Texts are linked when their sets of ``shingle``-word runs have a Jaccard similarity
    of ``percent`` / 100 or more.  Texts that are null or without words have no shingles
    and are linked with nothing, so they are their own component.  Repeated rows stay.
    """
    scheme, rows = PartEnum(percent), documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = dict(rows.dtypes)["key"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in pieces(batch.column(1)):
                n = len(texts)
                of, shingles = shingle_sets(texts, shingle)
                yield pa.record_batch([batch.column(0).slice(done, n), pa.array(sums(of, None, n)), pa.array(_set_hash(of, shingles, n))], names=["key", "n_shingles", "node"])
                done += n

    def sign(batches: Iterator[pa.RecordBatch], known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(0)):
                of, shingles = shingle_sets(texts, shingle)
                owner, band, signature = scheme.signatures(of, shingles, len(texts))
                if known is not None:
                    met = may_hold(known, signature)
                    owner, band, signature = owner[met], band[met], signature[met]
                node = _set_hash(of, shingles, len(texts))[owner]
                yield pa.record_batch([pa.array(signature.astype(np.int64)), pa.array(node), pa.array(scheme.least[band])], names=["signature", "node", "least"])

    def sets_of(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Shingles of the wanted nodes, each once per task however many copies it has there."""
        done = np.zeros(0, np.int64)
        for batch in batches:
            for texts in pieces(batch.column(0)):
                of, shingles = shingle_sets(texts, shingle)
                node = _set_hash(of, shingles, len(texts))
                new = np.zeros(len(node), bool)
                new[np.unique(node, return_index=True)[1]] = True
                new &= may_hold(wanted, node) & ~np.isin(node, done)
                done = np.concatenate([done, node[new]])
                ends = np.append(0, np.cumsum(sums(of, None, len(texts))[new]))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(shingles[new[of]].astype(np.int64)))
                yield pa.record_batch([pa.array(node[new]), lists], names=["node", "shingles"])

    members = _kept(rows.mapInArrow(describe, f"key {key_type}, n_shingles long, node long"), "members")
    signed = rows.select("text").mapInArrow(sign, "signature long, node long, least long")
    hubs = signed.groupBy("signature").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub <> other").select("signature", "hub")
    hubs = _kept(hubs, "hubs")
    # Most signatures belong to one node only.  A table of the others keeps those out of the second shuffle.
    context = documents.sparkSession.sparkContext
    met = context.broadcast(bit_table(hubs, F.col("signature")))
    signed = rows.select("text").mapInArrow(lambda batches: sign(batches, met.value), "signature long, node long, least long")
    # ``least`` grows with the band, so it also tells a node's two bands apart.
    shared = _kept(signed.join(hubs, "signature").distinct(), "shared")
    enough = shared.groupBy("node", "least").agg(F.count("*").alias("n")).where("n >= least").select("node", "least")
    shared = _kept(shared.join(enough, ["node", "least"]).select("signature", "node"), "similar")
    hubs = shared.groupBy("signature").agg(F.min("node").alias("hub"))
    shared = shared.join(hubs, "signature")
    to_hub = shared.where("node <> hub").groupBy(F.col("node").alias("a"), F.col("hub").alias("b")).agg(F.count("*").alias("signatures"))
    to_hub = _kept(to_hub, "pairs")

    nodes = _kept(to_hub.select(F.col("a").alias("node")).union(to_hub.select("b")).distinct(), "nodes")
    wanted = context.broadcast(bit_table(nodes, F.col("node")))
    sets = rows.select("text").mapInArrow(lambda batches: sets_of(batches, wanted.value), "node long, shingles array<long>")
    sets = sets.join(nodes, "node", "left_semi").dropDuplicates(["node"])
    sets = _kept(sets.withColumn("some", F.filter("shingles", lambda x: x % 8 == 0)), "sets")

    # The hub that shares most signatures comes first; the others count only where that leaves nodes apart.
    best = to_hub.groupBy("a").agg(F.max_by("b", "signatures").alias("b"))
    links = _kept(_linked(best, sets, percent), "best")
    labels = components(links)
    links = _kept(links.union(_linked(_apart(to_hub, labels).select("a", "b"), sets, percent)), "hubs")
    labels = components(links)

    # Signatures whose nodes are still in several components may hide links between nodes that are no hubs.
    named = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = named.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n")).where("least <> most and n > 2")
    contested = _kept(shared.join(split, "signature", "left_semi").select("node").distinct(), "contested")
    if not contested.isEmpty():
        rare = _kept(_rare_shingles(contested, sets, percent), "rare")
        rare = _kept(rare.join(rare.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1"), "shingle"), "used")
        for turn in range(TURNS):
            links = _kept(links.union(_linked(_rare_pairs(rare, labels, percent, turn), sets, percent)), "met")
            labels = components(links)
        labels = components(links.union(_linked(_rare_pairs(rare, labels, percent), sets, percent)))

    grouped = members.where("n_shingles > 0").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("key").alias("component_id"), F.count("*").alias("n")).where("n > 1").select("component", "component_id")
    alone = members.join(labels, "node", "left").withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    return alone.join(least, "component", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
