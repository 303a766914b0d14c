"""The partitioned lake: writing, de-duplication, time-range scans and layout checks.

Layout: ``<root>/source=<name>/date=YYYY-MM-DD/hour=HH/part-*.parquet``, zstd,
microsecond timestamps.  Each row is filed under its own UTC hour, so a time
filter on ``date``/``hour`` prunes exactly.  Lakes written by the per-host
agent file a whole batch under its first row's hour; for those, partition
pruning needs a slack, or none at all.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hostlake import fs
from hostlake.schemas import CPU_TABLE, JOURNAL_COLUMNS, JOURNAL_TABLE, JOURNAL_WRITTEN
from hostlake.sources.lake import read_lake


def partition_columns(ts: Column) -> list[Column]:
    """UTC ``date`` ('YYYY-MM-DD') and two-digit ``hour`` of a timestamp."""
    return [F.date_format(ts, "yyyy-MM-dd").alias("date"), F.date_format(ts, "HH").alias("hour")]


def check_schema(df: DataFrame, expected: StructType) -> None:
    """Fail before writing when a column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))


#: Rows per file in batch writes: some hundred MB of compressed journal records.
FILE_ROWS = 2_000_000


def default_schema(source: str) -> StructType:
    return JOURNAL_WRITTEN if source == "journal" else CPU_TABLE


def write_lake(df: DataFrame, root: str, source: str, max_rows: int = FILE_ROWS,
               schema: StructType | None = None) -> str:
    """Append ``df`` under ``root/source=<source>/date=/hour=`` and return that folder.

    The schema is checked first; a folder that holds a streaming commit log is
    refused, since a batch append there would be invisible to readers of that
    log.  Rows are rebalanced on (date, hour): the adaptive planner splits a
    busy hour over several tasks and merges quiet ones, instead of one task
    per hour.  ``max_rows`` caps rows per file.  Files appear only when their
    task commits.
    """
    if max_rows <= 0:
        raise ValueError("max_rows must be positive")
    expected = schema or default_schema(source)
    check_schema(df, expected)
    spark = df.sparkSession
    target = f"{root.rstrip('/')}/source={source}"
    if fs.exists(spark, f"{target}/_spark_metadata"):
        raise ValueError(f"{target} holds a streaming commit log; write it through the stream instead")
    rows = df.select(*expected.fieldNames(), *partition_columns(F.col("ts")))
    rows = rows.hint("rebalance", "date", "hour")
    (
        rows.write.mode("append")
        .option("compression", "zstd")
        .option("maxRecordsPerFile", str(max_rows))
        .partitionBy("date", "hour")
        .parquet(target)
    )
    return target


def write_and_read(df: DataFrame, root: str, source: str, max_rows: int = FILE_ROWS) -> DataFrame:
    """``write_lake`` followed by a read of that source's committed files."""
    write_lake(df, root, source, max_rows)
    return read_lake(df.sparkSession, root, source)


def dedup_journal(stored: DataFrame) -> DataFrame:
    """One row per (seqnum_id, seqnum) of stored rows, from the first stored copy (smallest file_name)."""
    first = F.min(F.struct("file_name", "cursor", "ts", "host"))
    agg = stored.groupBy("seqnum_id", "seqnum").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
    return agg.select("seqnum_id", "seqnum", "_f.cursor", "_f.ts", "_f.host", "_f.file_name", "copies")


def dedup_stored_records(stored: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows, one per (seqnum_id, seqnum) from the first stored copy, with ``columns``."""
    rest = [c for c in columns if c not in ("seqnum_id", "seqnum", "file_name")]
    agg = stored.groupBy("seqnum_id", "seqnum").agg(F.min(F.struct("file_name", *rest)).alias("_f"))
    return agg.select("seqnum_id", "seqnum", *[F.col(f"_f.{c}").alias(c) for c in rest])


def _hour_start(date: Column, hour: Column) -> Column:
    return F.to_timestamp(F.concat(date, F.lit(" "), hour), "yyyy-MM-dd HH")


def scan_time_range(lake: DataFrame, start: datetime, end: datetime, slack_hours: int | None = None) -> DataFrame:
    """Rows with start <= ts < end.

    ``slack_hours=None`` applies no folder filter (agent-written lakes, where
    drift is unbounded).  A number adds a ``date``/``hour`` filter widened by
    that many hours, which prunes partitions of a partitioned lake; use 0 for
    lakes written by ``write_lake``.
    """
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    out = lake.where((F.col("ts") >= s) & (F.col("ts") < e))
    if slack_hours is not None:
        lo = start.astimezone(timezone.utc) - timedelta(hours=slack_hours)
        hi = end.astimezone(timezone.utc) + timedelta(hours=slack_hours)
        days = []
        d = lo.date()
        while d <= hi.date():
            days.append(d.isoformat())
            d += timedelta(days=1)
        folder = _hour_start(F.col("date"), F.col("hour"))
        lo_hour = lo.replace(minute=0, second=0, microsecond=0)
        out = out.where(
            F.col("date").isin(days)
            & (folder >= F.lit(lo_hour.replace(tzinfo=None)).cast("timestamp"))
            & (folder < F.lit(hi.replace(tzinfo=None)).cast("timestamp"))
        )
    return out


def partition_drift(stored: DataFrame) -> DataFrame:
    """Per (date, hour) folder: rows, rows whose own UTC hour differs, and the largest offset in hours."""
    folder = _hour_start(F.col("date"), F.col("hour"))
    offset = F.abs(F.unix_seconds(F.date_trunc("hour", F.col("ts"))) - F.unix_seconds(folder)) / 3600
    d = stored.withColumn("_off", offset.cast("bigint"))
    return d.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_off") != 0).alias("drifted"),
        F.coalesce(F.max("_off"), F.lit(0)).cast("bigint").alias("max_offset_h"),
    )


# Rows of a refiled agent lake: the 16 journal columns and the host.
REFILED = StructType(list(JOURNAL_TABLE.fields) + [StructField("host", StringType(), True)])


def lake_refile(stored: DataFrame, root: str, max_rows: int = FILE_ROWS) -> DataFrame:
    """Rewrite stored journal rows into a new lake under ``root``, each under its own UTC hour, and read it back.

    The old lake is only read; torn files are not carried over because
    ``stored`` holds committed rows only.
    """
    rows = stored.select(*JOURNAL_COLUMNS, "host")
    write_lake(rows, root, "journal", max_rows, schema=REFILED)
    return read_lake(stored.sparkSession, root, "journal", schema=REFILED)


def lake_file_stats(journal_rows: DataFrame, cpu_rows: DataFrame) -> DataFrame:
    """Per (source, file): folder, committed flag, rows and time span, torn files included.

    Both inputs need file_name, date, hour and a timestamp ``ts``.
    """
    cols = ["file_name", "date", "hour", "ts"]
    both = journal_rows.select(F.lit("journal").alias("source"), *cols).unionByName(
        cpu_rows.select(F.lit("cpu").alias("source"), *cols)
    )
    agg = both.groupBy("source", "file_name").agg(
        F.min("date").alias("date"), F.min("hour").alias("hour"), F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
    )
    return agg.select("source", "file_name", "date", "hour", F.col("file_name").endswith(".parquet").alias("committed"),
                      "rows", "min_ts", "max_ts")
