"""Ordered look-backs that do not put a whole hot key into one task.

A per-key window sorts every row of the key in one task.  One host or one
journal can hold a large share of all rows, so ordered work is split into
(key, bucket) windows, where the bucket is a coarse slice of the order column,
and the last row of the earlier buckets is carried in from a small per-bucket
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, keys: list[str], order: str, bucket: Column, carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and every column of ``carry``: the values of the row
    just before each row in ``order`` within ``keys`` (NULL for the first row).

    Work is partitioned by (keys, bucket); ``bucket`` must not decrease as
    ``order`` grows.  Rows tied on ``order`` keep an arbitrary but fixed order.
    """
    return _previous_row(df, keys, order, bucket, carry).drop("_bucket")


def _previous_row(df: DataFrame, keys: list[str], order: str, bucket: Column, carry: list[str]) -> DataFrame:
    """As ``previous_row``, with the rows still partitioned by ``keys`` and the ``_bucket`` column."""
    cols = [order, *carry]
    b = df.withColumn("_bucket", bucket)
    last = b.groupBy(*keys, "_bucket").agg(F.max(F.struct(*cols)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = b.join(last, on=[*keys, "_bucket"], how="left")
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    first = F.row_number().over(w) == 1
    return joined.select(
        "*",
        *[F.when(first, F.col(f"_carry.{c}")).otherwise(F.lag(c).over(w)).alias(f"prev_{c}") for c in cols],
    ).drop("_carry")


def gap_sessions(df: DataFrame, keys: list[str], ts: str, gap_s: float, bucket: Column) -> DataFrame:
    """Assign each row a ``session_start``: a session starts at a row more than ``gap_s``
    seconds after the previous row of its key.

    Sessions may cross buckets: the last session start of earlier buckets is
    carried into each bucket from the per-bucket table.
    """
    p = _previous_row(df, keys, ts, bucket, [])
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"prev_{ts}"))
    p = p.withColumn("_start", F.col(f"prev_{ts}").isNull() | (gap > int(gap_s * 1_000_000)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("_run_start", F.max(F.when(F.col("_start"), F.col(ts))).over(w))
    starts = p.groupBy(*keys, "_bucket").agg(F.max(F.when(F.col("_start"), F.col(ts))).alias("_last_start"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*keys, "_bucket", F.max("_last_start").over(wb).alias("_carried"))
    j = p.join(starts, on=[*keys, "_bucket"], how="left")
    out = j.withColumn("session_start", F.coalesce(F.col("_run_start"), F.col("_carried")))
    return out.drop("_start", "_bucket", "_run_start", "_carried", f"prev_{ts}")
