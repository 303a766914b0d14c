"""Continuous ingest of landed files into the lake.

One query writes typed rows to ``lake/source=<source>`` and a second query
writes rejects, each with its own checkpoint, because two outputs of one
stream cannot commit together.  For the journal a third query follows the
lake's commit log and saves resume cursors from each commit's new rows, so a
cursor can lag behind the stored rows but never run ahead of them.

Files are capped at ``max_rows`` rows, a trigger fires every ``trigger``
(journal 60 s, CPU 5 min), and ``available_now=True`` drains everything landed
and stops.  After a stop the next start resumes from the checkpoints: files
already committed are not read again and unfinished ones are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from hostlake import fs
from hostlake.operators import cpu as C
from hostlake.operators import journal as J
from hostlake.operators.lake import partition_columns
from hostlake.plans.cursors import advance_cursor_table
from hostlake.schemas import CPU_TABLE, JOURNAL_COLUMNS, JOURNAL_WRITTEN
from hostlake.sources.landing import HOST_FOLDER, read_cpu_snapshots, read_journal, read_journal_text

DEFAULT_TRIGGER = {"journal": "60 seconds", "cpu": "5 minutes"}
#: Tasks that write the rows of one hour in a micro-batch, and so the files it adds to that hour's folder.
WRITERS_PER_HOUR = 4
#: How often the lake is checked for new commits, and how many cursor table versions of a run stay for readers.
CURSOR_TRIGGER, CURSOR_VERSIONS = "2 seconds", 10


@dataclass
class IngestStream:
    """The running queries of one source and the folders they write."""

    source: str
    lake: str
    rejects: str
    schema: StructType
    queries: list[StreamingQuery] = field(default_factory=list)
    cursors: str | None = None
    saver: StreamingQuery | None = None

    def _all(self) -> list[StreamingQuery]:
        return [*self.queries, *([self.saver] if self.saver else [])]

    def drain(self) -> None:
        """Wait until all landed input is stored and its cursors are saved."""
        for q in self._all():
            if q.isActive:
                q.processAllAvailable()
        self.raise_failures()

    def wait(self) -> None:
        """Wait until the rows and rejects have ended, then save the last cursors and stop."""
        for q in self.queries:
            q.awaitTermination()
        self.finish()

    def finish(self) -> None:
        """Save the cursors of all committed rows and stop."""
        if self.saver and self.saver.isActive:
            self.saver.processAllAvailable()
            self.saver.stop()
        self.raise_failures()

    def stop(self) -> None:
        """Stop at once.  The next start reads unfinished input again and saves cursors still missing."""
        for q in self._all():
            q.stop()

    def ended(self) -> bool:
        return not any(q.isActive for q in self.queries)

    def failure(self) -> str | None:
        """What the first failed query says, if one failed."""
        return next((f"{q.name}: {error}" for q in self._all() if (error := q.exception()) is not None), None)

    def raise_failures(self) -> None:
        if failure := self.failure():
            raise RuntimeError(f"{self.source} ingest failed: {failure}")


def _sink(df: DataFrame, path: str, checkpoint: str, name: str, trigger: str, available_now: bool,
          max_rows: int, partitioned: bool) -> StreamingQuery:
    if partitioned:
        # Without this every task would add a file of its own to every hour.
        writer = F.pmod(F.xxhash64("host", "ts"), F.lit(WRITERS_PER_HOUR))
        df = df.repartition("date", "hour", writer)
    w = (
        df.writeStream.format("parquet").queryName(name)
        .option("path", path).option("checkpointLocation", checkpoint)
        .option("compression", "zstd").option("maxRecordsPerFile", str(max_rows))
        .outputMode("append")
    )
    if partitioned:
        w = w.partitionBy("date", "hour")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def save_cursors(spark: SparkSession, lake: str, schema: StructType, root: str, checkpoint: str,
                 trigger: str = CURSOR_TRIGGER) -> StreamingQuery:
    """Keep the cursor table under ``root`` up with the journal rows committed to a stream-written ``lake``.

    The lake's own commit log is the input, so only stored rows count and each is read once.
    Killed before its table is written, a step is repeated by the next run, to the same result.
    """
    fs.make_folder(spark, lake)
    committed = spark.readStream.schema(schema).parquet(lake).select("seqnum_id", "seqnum", "cursor")
    own: list[str] = []

    def save(batch: DataFrame, _: int) -> None:
        own.append(advance_cursor_table(J.latest_cursors(batch), root))
        if len(own) > CURSOR_VERSIONS:
            fs.remove_own(batch.sparkSession, own.pop(0))

    query = committed.writeStream.queryName("journal_cursors").option("checkpointLocation", checkpoint)
    return query.trigger(processingTime=trigger).foreachBatch(save).start()


def start_ingest(spark: SparkSession, source: str, landing: str, out_root: str, checkpoint_root: str,
                 max_rows: int = 10_000, trigger: str | None = None, available_now: bool = False,
                 max_files: int | None = None, pattern: str | None = None,
                 spread: int | None = None, text: bool = False, host: str = HOST_FOLDER) -> IngestStream:
    """Start the queries for ``source`` ('journal' or 'cpu') over the ``landing`` folder.

    ``text=True`` reads raw journal export files instead of landed tables, with
    the host taken from the path (see ``read_journal_text``).  ``spread``
    round-robins each micro-batch over that many tasks before parsing; use it
    when landed files are few and large and cannot be split.
    """
    if source not in ("journal", "cpu") or text and source != "journal":
        raise ValueError(f"unknown source {source!r}" if not text else "only the journal is exported as text")
    if max_rows <= 0:
        raise ValueError("max_rows must be positive")
    trigger = trigger or DEFAULT_TRIGGER[source]
    root, ck = out_root.rstrip("/"), checkpoint_root.rstrip("/")
    if text:
        raw = read_journal_text(spark, landing, stream=True, host=host, max_files=max_files)
        rows, rejects = J.parse_journal(raw, keep=["file_path", "host"]), J.journal_rejects(raw)
        columns = ["file_path", "host", *JOURNAL_COLUMNS]
    elif source == "journal":
        raw = read_journal(spark, landing, stream=True, max_files=max_files, pattern=pattern)
        raw = raw.repartition(spread) if spread else raw
        rows, rejects, columns = J.parse_journal(raw, keep=J.POSITION), J.journal_rejects(raw), JOURNAL_WRITTEN.fieldNames()
    else:
        snaps = read_cpu_snapshots(spark, landing, stream=True, max_files=max_files, pattern=pattern)
        snaps = snaps.repartition(spread) if spread else snaps
        rows, rejects, columns = C.parse_cpu(snaps), C.cpu_rejects(snaps), CPU_TABLE.fieldNames()
    rows = rows.select(*columns, *partition_columns(F.col("ts")))
    handle = IngestStream(source, f"{root}/lake/source={source}", f"{root}/rejects/source={source}", StructType(
        [StructField(f.name, f.dataType, True) for f in rows.schema]))
    handle.queries.append(_sink(rows, handle.lake, f"{ck}/rows", f"{source}_rows", trigger, available_now, max_rows, True))
    handle.queries.append(_sink(rejects, handle.rejects, f"{ck}/rejects", f"{source}_rejects", trigger, available_now, max_rows, False))
    if source == "journal":
        handle.cursors = f"{root}/cursors/source=journal"
        handle.saver = save_cursors(spark, handle.lake, handle.schema, handle.cursors, f"{ck}/cursors")
    return handle


def read_ingested(spark: SparkSession, handle: IngestStream) -> DataFrame:
    """Committed rows of a stream-written lake (read through its commit log)."""
    return spark.read.schema(handle.schema).parquet(handle.lake)


def run_to_completion(spark: SparkSession, source: str, landing: str, out_root: str, checkpoint_root: str,
                      **options) -> IngestStream:
    """Drain everything landed so far with ``availableNow`` and wait for all queries to end; options as in ``start_ingest``."""
    handle = start_ingest(spark, source, landing, out_root, checkpoint_root, available_now=True, **options)
    handle.wait()
    return handle
