"""Document fingerprints from spot signatures.

A spot is a common word, the anchor, together with the next few content words after
it.  Prose is full of anchors while headers, lists and link bars have few, so the set
of a text's spots follows its prose.  The set is the fingerprint.  Fingerprints are
divided into partitions by set length: sets that are more than one partition apart
differ too much in length to be alike and are not compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.llm.words import let

#: Anchors: frequent function words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be but by for from has have in is it not of on or that the this to was were with
als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au ce dans du elle est et il la le les ne par pas pour que qui sur un une
con de del el en es los no para por se su y
""".split()

#: Content words in a chain, and the spots below which every content word counts as anchored.
CHAIN, FEWEST = 3, 4
#: Sets whose lengths differ by this factor or more may be in partitions too far apart to be compared.
LENGTH_RATIO = 10


def fingerprint(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of the text's spots.

    Words are runs of letters and digits in lower case.  A text with fewer than
    ``FEWEST`` spots uses the chain from each of its content words (or from each word
    if all are anchors).  A text that is null or without words has an empty set.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    after_anchor = lambda ws, i: F.coalesce(F.get(ws, i - 1).isin(ANCHORS), F.lit(False)).alias("anchored")

    def content(ws: Column) -> Column:
        some = F.array_compact(F.transform(ws, lambda w, i: F.when(~w.isin(ANCHORS), F.struct(w.alias("word"), after_anchor(ws, i)))))
        return let(some, lambda found: F.when(F.size(found) > 0, found).otherwise(F.transform(ws, lambda w: F.struct(w.alias("word"), F.lit(False).alias("anchored")))))

    hashed = lambda ws, i: F.pmod(F.xxhash64(*[F.get(ws, i + k)["word"] for k in range(CHAIN)]), F.lit(1 << 32))

    def spots(ws: Column) -> Column:
        anchored = F.array_compact(F.transform(ws, lambda w, i: F.when(w["anchored"], hashed(ws, i))))
        return let(anchored, lambda found: F.when(F.size(found) >= FEWEST, found).otherwise(F.transform(ws, lambda w, i: hashed(ws, i))))

    return F.sort_array(F.array_distinct(let(let(words, content), spots)))


def fingerprint_text(spots: Column) -> Column:
    """The set as text, eight hexadecimal digits for each spot."""
    return F.array_join(F.transform(spots, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def length_partition(spots: Column) -> Column:
    """Partition of a set by its length, in equal ratios."""
    return F.floor(F.log(F.size(spots) + F.lit(1.0)) / math.log(LENGTH_RATIO)).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints, from 0 to 1.

    Sets that are more than one length partition apart count as 0 without being
    compared.  Two empty sets are equal, so 1.
    """
    both = F.size(F.array_intersect(a, b))
    return (
        F.when(a == b, 1.0)
        .when(F.abs(length_partition(a) - length_partition(b)) > 1, 0.0)
        .otherwise(let(both, lambda n: n / (F.size(a) + F.size(b) - n)))
    )


def print_id(spots: Column) -> Column:
    """Id of a fingerprint; equal fingerprints share it."""
    return F.sha2(fingerprint_text(spots), 256)


def similar_prints(queries: DataFrame, documents: DataFrame, percent: int = 80) -> DataFrame:
    """Fingerprints of ``documents`` whose Jaccard similarity with one of ``queries`` is ``percent`` or more.

    Both tables have fingerprints in ``spots``.  Returns ``query`` and ``match`` (ids as ``print_id`` gives them) and
    ``likeness``, a row per pair of different fingerprints: texts with equal ones, empty ones among them,
    share an id and need no search.  Null fingerprints match nothing.

    Sets are divided into bands by length, so narrow that similar ones lie in the same band or the next.
    Within these, a set can only be similar if it holds one of the query's rarest spots: of n spots
    it must share ``percent``, so it cannot miss all of the first n - ``percent`` * n + 1.
    """
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    size = F.size("spots")
    # A little wider than the exact ratio, so that rounding never puts similar sets two bands apart.
    band = F.floor(F.log(size.cast("double")) / (math.log(100 / percent) * (1 + 1e-9)))
    prints = lambda df: df.select("spots").where(size > 0).distinct().select(print_id(F.col("spots")).alias("id"), "spots", band.alias("band"))
    asked, known = prints(queries), prints(documents)
    postings = known.select("id", "band", F.explode("spots").alias("spot"))
    wanted = asked.select(F.col("id").alias("query"), F.col("band").alias("own"), size.alias("n"), F.explode("spots").alias("spot"))
    common = postings.groupBy("spot").agg(F.count("*").alias("texts"))
    ranked = wanted.join(common, "spot").groupBy("query", "own", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "spot"))).alias("found"))
    # Spots that no document holds are the rarest of all and take up places of the first ones.
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("found"))
    rare = ranked.where(first > 0).select("query", "own", F.explode(F.slice("found", F.lit(1), first.cast("int"))["spot"]).alias("spot"))
    rare = rare.select("query", "spot", F.explode(F.array(*[F.col("own") + d for d in (-1, 0, 1)])).alias("band"))
    pairs = postings.join(rare, ["band", "spot"]).where(F.col("id") != F.col("query")).select("query", F.col("id").alias("match")).distinct()
    pairs = pairs.join(asked.select(F.col("id").alias("query"), F.col("spots").alias("a")), "query")
    pairs = pairs.join(known.select(F.col("id").alias("match"), F.col("spots").alias("b")), "match")
    pairs = pairs.withColumn("both", F.size(F.array_intersect("a", "b"))).withColumn("either", F.size("a") + F.size("b") - F.col("both"))
    return pairs.where(100 * F.col("both") >= percent * F.col("either")).select("query", "match", (F.col("both") / F.col("either")).alias("likeness"))
