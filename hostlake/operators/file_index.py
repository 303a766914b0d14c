"""An index of the time span that each lake file covers, to read only the files a question needs.

Agents file a whole batch under its first row's hour, so folder names say little about
the times inside.  The index says it exactly, per file and host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostlake.sources.lake import read_lake


def write_file_index(lake: DataFrame, path: str) -> None:
    """Write ``file, host, min_ts, max_ts, rows`` of a lake read from files.  Only host and ts are scanned."""
    spans = lake.groupBy(F.col("_metadata.file_path").alias("file"), "host").agg(
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"), F.count("*").alias("rows"))
    spans.write.parquet(path)


def files_for(index: DataFrame, spans: DataFrame) -> list[str]:
    """Files with rows that may lie in one of the ``spans`` (host, start, end, both ends included)."""
    # A host's spans are reduced to hours before the join, so many spans cost no more than one an hour.
    hour = lambda ts: F.date_trunc("hour", ts)
    hours = lambda start, end: F.explode(F.sequence(hour(start), hour(end), F.expr("interval 1 hour")))
    wanted = spans.select("host", "start", "end", hours("start", "end").alias("hour"))
    wanted = wanted.groupBy("host", "hour").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    covered = index.select("file", "host", "min_ts", "max_ts", hours("min_ts", "max_ts").alias("hour"))
    hit = covered.join(wanted, ["host", "hour"]).where((F.col("min_ts") <= F.col("end")) & (F.col("max_ts") >= F.col("start")))
    return sorted(r.file for r in hit.select("file").distinct().collect())


def read_files(spark: SparkSession, root: str, source: str, files: list[str], schema: StructType | None = None) -> DataFrame:
    """The rows of some files of a lake, as ``read_lake`` returns them."""
    whole = read_lake(spark, root, source, schema)
    return spark.read.schema(whole.schema).option("basePath", f"{root.rstrip('/')}/source={source}").parquet(*files) if files else whole.where("false")


def scan_spans(spark: SparkSession, root: str, source: str, index: str, spans: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Rows of the files that may hold something for one of the ``spans``; the others are never opened."""
    return read_files(spark, root, source, files_for(spark.read.parquet(index), spans), schema)


def oom_postmortem(spark: SparkSession, root: str, index: str, before_s: int = 600, schema: StructType | None = None) -> DataFrame:
    """Everything a host logged in the ``before_s`` seconds up to each out-of-memory kill, the kill included.

    Rows that are equal in all returned columns appear once, so stored copies do not repeat.
    """
    kill = (F.col("transport") == "kernel") & F.col("message").contains("Out of memory: Killed process")
    kills = read_lake(spark, root, "journal", schema).where(kill).select(
        "host", F.col("seqnum_id").alias("kill_seqnum_id"), F.col("seqnum").alias("kill_seqnum"), F.col("ts").alias("kill_ts")).distinct()
    start = F.col("kill_ts") - F.make_dt_interval(secs=F.lit(before_s))
    kills = kills.withColumn("start", start)
    records = scan_spans(spark, root, "journal", index, kills.select("host", "start", F.col("kill_ts").alias("end")), schema)
    # Records meet only kills of their own or the next time slice, so a host with many kills stays cheap.
    part = lambda ts: F.floor(F.unix_seconds(ts) / before_s)
    kills = kills.withColumn("part", F.explode(F.sequence(part("start"), part("kill_ts"))))
    records = records.select("host", "seqnum_id", "seqnum", "ts", "priority", "syslog_identifier", "systemd_unit", "message", part("ts").alias("part"))
    found = records.join(kills, ["host", "part"]).where(F.col("ts").between(F.col("start"), F.col("kill_ts")))
    return found.select(
        "host", "kill_seqnum_id", "kill_seqnum", "kill_ts", "seqnum_id", "seqnum", "ts", "priority", "syslog_identifier", "systemd_unit", "message").distinct()
