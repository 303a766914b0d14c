"""Packing documents into batches of similar length with little padding.

Batches pad their documents to the upper length of the bucket they come from.  The
histogram of lengths over all documents decides where buckets end: dynamic
programming finds the boundaries with the least padding in total.  Inside a bucket,
documents are dealt out to as many batches as its budget of padded tokens takes, so
repeated documents, which stand next to each other, go to different ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlake.session import new_work_dir

#: Lengths up to 2 * FINE are told apart exactly, longer ones to one part in FINE.
FINE = 128
#: Documents numbered together within a bucket, on average.
RUN = 20_000


def length_step(length: Column) -> Column:
    """The length rounded up to its histogram step; all lengths together have a few thousand steps."""
    width = F.expr("1L") * F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 7, F.lit(0))).cast("long")
    return (F.ceil(length / width) * width).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    ``lengths`` are the longest of each step, ascending, ``counts`` its documents and ``totals`` their tokens.
    """
    n = len(lengths)
    count, total = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (counts, totals))
    least = np.full((buckets + 1, n + 1), np.inf)
    least[:, 0], cut = 0, np.zeros((buckets + 1, n + 1), int)
    for b in range(1, buckets + 1):
        for j in range(1, n + 1):
            padding = least[b - 1, :j] + lengths[j - 1] * (count[j] - count[:j]) - (total[j] - total[:j])
            cut[b, j] = np.argmin(padding)
            least[b, j] = padding[cut[b, j]]
    out, j = [], n
    for b in range(buckets, 0, -1):
        if j:
            out.append(int(lengths[j - 1]))
            j = cut[b, j]
    return out[::-1]


def pack(documents: DataFrame, length: Column, key: str = "doc_id", buckets: int = 12, budget: int = 65_536) -> DataFrame:
    """``key``, ``n_tokens``, ``bucket_length``, ``batch`` (number within its bucket), ``place`` and ``padding`` per row.

    A bucket has as few batches as keep each within ``budget`` tokens at the bucket's length,
    the length of its longest document; they differ by one document at most.  A document longer
    than the budget is a batch of its own.  A null length counts as 0.  Repeated rows are packed each,
    in different batches as long as the bucket has enough.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    # Lengths are kept, so they are computed once and all further work reads two numbers per document.
    path = f"{new_work_dir(documents.sparkSession, 'packing')}/lengths"
    rows.write.parquet(path)
    rows = documents.sparkSession.read.schema(rows.schema).parquet(path)
    rows = rows.withColumn("step", length_step(F.col("n_tokens")))
    histogram = rows.groupBy("step").agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n"), F.sum("n_tokens").alias("total")).orderBy("step").toPandas()
    ends = best_boundaries(*(histogram[c].to_numpy() for c in ("longest", "n", "total")), buckets) if len(histogram) else [0]
    runs = int(histogram["n"].sum()) // RUN + 1

    bucket = F.element_at(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e >= F.col("n_tokens")), 1)
    rows = rows.withColumn("bucket_length", bucket).withColumn("mixed", F.xxhash64("key", "n_tokens"))
    rows = rows.withColumn("run", F.pmod("mixed", F.lit(runs)))
    # A large bucket is numbered run by run, each run starting where the ones before it end.
    sizes = rows.groupBy("bucket_length", "run").agg(F.count("*").alias("size"))
    before = Window.partitionBy("bucket_length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    room = F.greatest(F.floor(F.lit(budget) / F.greatest("bucket_length", F.lit(1))), F.lit(1))
    batches = F.ceil(F.sum("size").over(Window.partitionBy("bucket_length")) / room)
    starts = sizes.select("bucket_length", "run", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"), batches.alias("batches"))
    within = F.row_number().over(Window.partitionBy("bucket_length", "run").orderBy("mixed", "key")) - 1
    numbered = rows.withColumn("within", within).join(starts, ["bucket_length", "run"]).withColumn("number", F.col("start") + F.col("within"))
    return numbered.select(
        F.col("key").alias(key), "n_tokens", "bucket_length",
        (F.col("number") % F.col("batches")).alias("batch"), F.floor(F.col("number") / F.col("batches")).alias("place"),
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
    )
