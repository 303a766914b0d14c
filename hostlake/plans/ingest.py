"""Batch ingest of landed journal lines and CPU snapshots into their lakes.

Each job checks its arguments, writes the typed rows into the lake, writes
rejects with their raw input and reason to their own table, and derives the
side tables (failure counts, cursors, failure streaks) from what was written,
so a side table never claims rows that did not commit.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake import fs
from hostlake.operators import cpu as C
from hostlake.operators import journal as J
from hostlake.operators.lake import FILE_ROWS, write_lake
from hostlake.operators.routing import profile_routes
from hostlake.plans.cursors import write_cursor_table
from hostlake.sources.lake import read_lake

FINISHED = "attempt string, written bigint, rejected bigint"
JOURNAL_OUTPUT = ["file_path", "line_no", "host"]


@dataclass
class IngestResult:
    """Folders written by an ingest job, and the written rows read back."""

    rows: DataFrame
    lake: str
    rejects: str
    side: dict


def _check(out_root: str, max_rows: int) -> None:
    if not out_root:
        raise ValueError("an output folder is required")
    if max_rows <= 0:
        raise ValueError("max_rows must be positive")


def journal_ingest(raw: DataFrame, out_root: str, max_rows: int = FILE_ROWS) -> IngestResult:
    """Landed journal lines to ``out_root/lake/source=journal``, rejects, failure counts and cursors.

    Law: written rows + rejects + blank lines = input lines.
    """
    _check(out_root, max_rows)
    spark = raw.sparkSession
    root = out_root.rstrip("/")
    rows = J.parse_journal(raw, keep=JOURNAL_OUTPUT)
    lake = write_lake(rows, f"{root}/lake", "journal", max_rows)
    rejects_path = f"{root}/rejects/source=journal"
    J.journal_rejects(raw).write.mode("append").option("compression", "zstd").parquet(rejects_path)
    written = read_lake(spark, f"{root}/lake", "journal")
    rejects = spark.read.parquet(rejects_path)
    counts_path = f"{root}/counts/source=journal"
    J.failure_counts_from_outputs(written, rejects).write.mode("overwrite").parquet(counts_path)
    cursors = write_cursor_table(J.latest_cursors(written), f"{root}/cursors/source=journal")
    return IngestResult(written, lake, rejects_path, {"counts": counts_path, "cursors": cursors})


def cpu_ingest(snaps: DataFrame, out_root: str, max_rows: int = FILE_ROWS, limit: int = 5) -> IngestResult:
    """Landed snapshots to ``out_root/lake/source=cpu``, rejected snapshots and failure streaks.

    Streaks come from the written rows and rejects: a sample with stored rows
    succeeded, a rejected delivery failed.
    """
    _check(out_root, max_rows)
    spark = snaps.sparkSession
    root = out_root.rstrip("/")
    lake = write_lake(C.parse_cpu(snaps), f"{root}/lake", "cpu", max_rows)
    rejects_path = f"{root}/rejects/source=cpu"
    C.cpu_rejects(snaps).write.mode("append").option("compression", "zstd").parquet(rejects_path)
    written = read_lake(spark, f"{root}/lake", "cpu")
    rejects = spark.read.parquet(rejects_path)
    status = written.select("host", "boot_id", "ts", F.lit(False).alias("failed")).unionByName(
        rejects.select("host", "boot_id", "ts", F.lit(True).alias("failed"))
    )
    streaks_path = f"{root}/streaks/source=cpu"
    C.failure_streaks(status, limit).write.mode("overwrite").parquet(streaks_path)
    return IngestResult(written, lake, rejects_path, {"streaks": streaks_path})


def agent_ingest(spark: SparkSession, journal_lines: DataFrame, snapshots: DataFrame, routes: DataFrame,
                 out_root: str, profile: str = "default") -> DataFrame:
    """Validate a route profile, then ingest every registered source with its own row cap.

    Nothing is written when the profile is invalid.  ``out_root`` belongs to one
    run over one input: called with it again after a failure, the job keeps the
    sources that had finished and ingests only the others.  Each attempt at a source writes to
    ``out_root/<source>/attempt=<id>``; the source counts as finished once its row in
    ``out_root/<source>/finished``, which names the attempt, is committed.  Returns one row
    per registered source: rows written and rows rejected.
    """
    registered = profile_routes(routes, profile)
    report = []
    for route in registered:
        source, cap = route["source"], int(route["max_rows"])
        if source not in ("journal", "cpu"):
            report.append((source, 0, 0))
            continue
        base = f"{out_root.rstrip('/')}/{source}"
        if not fs.exists(spark, f"{base}/finished/_SUCCESS"):
            attempt = f"attempt={uuid.uuid4().hex[:12]}"
            ingest, rows = (journal_ingest, journal_lines) if source == "journal" else (cpu_ingest, snapshots)
            res = ingest(rows, f"{base}/{attempt}", cap)
            done = [(attempt, res.rows.count(), spark.read.parquet(res.rejects).count())]
            spark.createDataFrame(done, FINISHED).coalesce(1).write.mode("append").parquet(f"{base}/finished")
        row = spark.read.schema(FINISHED).parquet(f"{base}/finished").first()
        report.append((source, row.written, row.rejected))
    return spark.createDataFrame(report, "source string, written bigint, rejected bigint")
