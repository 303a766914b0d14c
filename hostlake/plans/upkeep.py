"""Upkeep of stored lakes: fewer and larger files, thinned history, and rejected lines taken back.

Every job writes beside the lake it reads and never changes it, so readers go on
with the old lake until the new one is complete.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostlake import fs
from hostlake.functions import variant_int, variant_string
from hostlake.functions.ints import strict_int64
from hostlake.operators import journal as J
from hostlake.operators.cpu import SERIES
from hostlake.operators.lake import FILE_ROWS, REFILED, partition_columns, write_lake
from hostlake.plans.incremental import APPENDED
from hostlake.schemas import CPU_TABLE, JOURNAL_COLUMNS
from hostlake.sources.lake import read_lake

FOLDER = ["date", "hour"]


def _content(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per hour, how many different rows there are and a checksum over them; only hashes are shuffled."""
    hashes = rows.select(*partition_columns(F.col("ts")), F.xxhash64(*columns).alias("h")).distinct()
    return hashes.groupBy(*FOLDER).agg(F.count("*").alias("n"), F.bit_xor("h").alias("checksum"))


def _compact(stored: DataFrame, root: str, source: str, schema: StructType, target_rows: int) -> DataFrame:
    columns = schema.fieldNames()
    old = stored.groupBy(*partition_columns(F.col("ts"))).agg(F.count("*").alias("stored"), F.countDistinct("file_name").alias("old_files"))
    largest, total = old.agg(F.max("stored"), F.sum("stored")).first()
    pieces = -(-(largest or 1) // target_rows)
    # A busy hour is divided by row hash, so no task holds more than about target_rows of it.
    rows = stored.select(*columns, *partition_columns(F.col("ts")), F.xxhash64(*columns).alias("_h"))
    rows = rows.withColumn("_piece", F.pmod("_h", F.lit(pieces))).repartition(*FOLDER, "_piece").distinct()
    sizes = rows.groupBy(*FOLDER, "_piece").agg(F.count("*").alias("_size"))
    hour = Window.partitionBy(*FOLDER)
    upto = hour.orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.select(*FOLDER, "_piece", (F.sum("_size").over(upto) - F.col("_size")).alias("_before"), F.sum("_size").over(hour).alias("_n"))
    place = F.row_number().over(Window.partitionBy(*FOLDER, "_piece").orderBy("_h", *columns)) - 1
    rows = rows.withColumn("_place", place).join(sizes, [*FOLDER, "_piece"])
    files = F.ceil(F.col("_n") / target_rows)
    file = F.floor((F.col("_before") + F.col("_place")) * files / F.col("_n"))
    # Files of one hour go to tasks next to each other, so that no two of them meet in a task and become one.
    tasks = max(pieces, -(-(total or 1) // target_rows))
    task = F.pmod(F.xxhash64(*FOLDER), F.lit(tasks)) + file
    target = f"{root}/source={source}"
    rows.select(*columns, *FOLDER, task.cast("int").alias("_task")).repartitionById(tasks, "_task").drop("_task").write.partitionBy(*FOLDER).parquet(target)
    new = read_lake(stored.sparkSession, root, source, schema)
    before, after = _content(stored, columns), _content(new, columns)
    if not before.exceptAll(after).isEmpty() or not after.exceptAll(before).isEmpty():
        raise RuntimeError(f"{target} does not hold the records of the old lake")
    report = new.groupBy(*FOLDER).agg(
        F.count("*").alias("rows"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.countDistinct("_metadata.file_path").alias("files"))
    return report.join(old.drop("stored"), FOLDER).select(F.lit(source).alias("source"), *FOLDER, "rows", "min_ts", "max_ts", "files", "old_files")


def lake_compaction(journal: DataFrame, cpu: DataFrame, root: str, target_rows: int = 1_000_000) -> DataFrame:
    """Write both lakes anew under ``root``, an hour of n rows in n / ``target_rows`` files, and report each hour.

    Rows equal in everything but where they are stored are copies, of which one is kept.
    Each row goes to the hour of its own time; rows without a time are refused.  The report is
    written to ``root/complete`` after both new lakes were found to hold every record of the
    old ones: a lake without it is not complete.
    """
    if target_rows <= 0:
        raise ValueError("target_rows must be positive")
    root = root.rstrip("/")
    reports = [_compact(journal, root, "journal", REFILED, target_rows), _compact(cpu, root, "cpu", CPU_TABLE, target_rows)]
    reports[0].unionByName(reports[1]).coalesce(1).write.parquet(f"{root}/complete")
    return journal.sparkSession.read.parquet(f"{root}/complete")


def thinned(cpu: DataFrame, cutoff: datetime) -> DataFrame:
    """Distinct CPU rows from ``cutoff`` on, and of earlier ones those that differences over hours need.

    Before the cutoff, the first sample of each series stays and the last of each hour.  Counters
    are cumulative, so what happened between two samples that stay is still exact.
    """
    rows = cpu.select(*CPU_TABLE.fieldNames()).repartition(*SERIES).distinct()
    recent = F.col("ts") >= F.lit(cutoff)
    rows = rows.withColumns({"_recent": recent, "_hour": F.date_trunc("hour", "ts")})
    first = F.min("ts").over(Window.partitionBy(*SERIES))
    last = F.max("ts").over(Window.partitionBy(*SERIES, "_hour", "_recent"))
    rows = rows.withColumns({"_first": first, "_last": last})
    return rows.where(F.col("_recent") | F.col("ts").isin(F.col("_first"), F.col("_last"))).select(*CPU_TABLE.fieldNames())


def cpu_lake_downsample(cpu: DataFrame, root: str, cutoff: datetime, max_rows: int = FILE_ROWS) -> DataFrame:
    """Write the ``thinned`` CPU lake under ``root``, which must not hold one yet, and read it back."""
    if fs.exists(cpu.sparkSession, f"{root.rstrip('/')}/source=cpu"):
        raise ValueError(f"{root} already holds a CPU lake")
    write_lake(thinned(cpu, cutoff), root, "cpu", max_rows)
    return read_lake(cpu.sparkSession, root, "cpu")


def tolerant_int(v: Column, key: str) -> Column:
    """bigint of ``key`` written as a JSON integer, or as a JSON string with spaces around the integer."""
    value = F.variant_get(v, f"$.{key}", "variant")
    number = F.when(F.schema_of_variant(value) == "BIGINT", F.variant_get(value, "$", "bigint"))
    return F.coalesce(number, strict_int64(F.trim(variant_string(v, key))))


def journal_rejects_replay(raw: DataFrame, stored: DataFrame, root: str, max_rows: int = FILE_ROWS) -> DataFrame:
    """Append rejected lines whose only fault is how a number is written to the lake under ``root``.

    ``raw`` holds landed or quarantined lines, ``stored`` the records of the existing lake.  Records that
    are stored, that ``raw`` also has in good form, or that an earlier run recovered are left out.  Of
    several lines with one record the first landed counts.  Lines that fail even so are written with
    their reason to a new folder under ``root/quarantine``.  Returns what this run appended.
    """
    spark, root, run = raw.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    lines, v = J.classify(raw).where(~F.col("blank")), F.col("_v")
    numbers = {"ts": "__REALTIME_TIMESTAMP", "monotonic_ts": "__MONOTONIC_TIMESTAMP", "seqnum": "__SEQNUM"}
    read = {column: tolerant_int(v, key) for column, key in numbers.items()}
    sound = v.isNotNull() & variant_string(v, "__SEQNUM_ID").isNotNull() & variant_string(v, "__CURSOR").isNotNull()
    for value in read.values():
        sound = sound & value.isNotNull()
    lines.where(F.col("reason").isNotNull() & ~F.coalesce(sound, F.lit(False))).select(*J.POSITION, "landed_at", "reason", "line").write.parquet(f"{root}/quarantine/run={run}")

    typed = J.typed_columns(v, F.col("_s")) | read | {"ts": F.timestamp_micros(read["ts"])}
    place = ["landed_at", "file_path", "line_no"]
    row = F.struct(*place, "host", *[typed[c].alias(c) for c in JOURNAL_COLUMNS if c not in ("seqnum_id", "seqnum")])
    # Accepted lines take part with their key alone.
    found = lines.where(sound).select(typed["seqnum_id"].alias("seqnum_id"), typed["seqnum"].alias("seqnum"), F.when(F.col("reason").isNotNull(), row).alias("row"))
    found = found.groupBy("seqnum_id", "seqnum").agg(F.min("row").alias("row"), F.count_if(F.col("row").isNull()).alias("accepted"))
    found = found.where("accepted = 0").select("seqnum_id", "seqnum", "row.*")
    known = stored.select("seqnum_id", "seqnum")
    if fs.exists(spark, f"{root}/source=journal"):
        known = known.unionByName(read_lake(spark, root, "journal", APPENDED).select("seqnum_id", "seqnum"))
    new = found.join(known, ["seqnum_id", "seqnum"], "left_anti")
    write_lake(new.withColumn("run_id", F.lit(run)), root, "journal", max_rows, APPENDED)
    return read_lake(spark, root, "journal", APPENDED).where(F.col("run_id") == run).drop("run_id")
