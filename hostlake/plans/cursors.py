"""The cursor table: one resume position per journal, replaced as a whole.

Each write goes to a new ``version=<n>`` folder; readers take the newest
version whose write committed (it has ``_SUCCESS``).  A reader therefore sees
the old table or the new one, never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake import fs
from hostlake.operators.journal import highest_with_cursor


def write_cursor_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the cursor table under ``root``; return its folder."""
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("error").option("compression", "zstd").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None when there is none."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fsys = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fsys.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fsys.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("version=")),
        reverse=True,
    )
    for name in names:
        if fs.exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            return f"{root.rstrip('/')}/{name}"
    return None


def read_cursor_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current cursor table, or None when none was written."""
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else None


def advance_cursor_table(positions: DataFrame, root: str) -> str:
    """Merge new positions (``seqnum_id, last_seqnum, cursor``) into the table and return the new version's folder.

    A position never moves back, so merging the same rows again changes nothing.
    """
    columns = ["seqnum_id", "last_seqnum", "cursor"]
    current = read_cursor_table(positions.sparkSession, root)
    both = positions.select(*columns) if current is None else positions.select(*columns).unionByName(current.select(*columns))
    top = both.groupBy("seqnum_id").agg(highest_with_cursor(F.col("last_seqnum"), F.col("cursor")).alias("top"))
    merged = top.select("seqnum_id", F.bitwise_not("top.k").alias("last_seqnum"), "top.cursor")
    return write_cursor_table(merged.coalesce(1), root)
