"""Landed input: journal export lines and /proc/stat snapshots.

Both are read with fixed schemas, so a batch read and a stream read of the
same folder see the same columns and no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.schemas import JOURNAL_LINES, STAT_SNAPSHOTS


INPUT_PARTITIONS = "hostlake.input.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch input to as many partitions as the session setting ``hostlake.input.partitions`` says.

    Unset, which is right for inputs of many files or row groups, nothing is
    shuffled.  Parsing is CPU-bound, so for a few large row groups the setting
    puts idle cores to use.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def _parquet(spark: SparkSession, path: str, schema, stream: bool, max_files: int | None,
             pattern: str | None) -> DataFrame:
    if stream:
        reader = spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        return reader.parquet(path)
    reader = spark.read.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return spread(reader.parquet(path))


def read_journal(spark: SparkSession, path: str, stream: bool = False, max_files: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Landed journal lines, one row per line: file_path, line_no, host, landed_at, line.

    Nothing is parsed or trimmed; empty, broken and repeated lines are kept.
    ``stream=True`` gives the same rows as a Structured Streaming source over
    the folder ``path``; ``pattern`` limits either read to matching file names.
    """
    return _parquet(spark, path, JOURNAL_LINES, stream, max_files, pattern).select(*JOURNAL_LINES.fieldNames())


def read_journal_files(spark: SparkSession, root: str, host_from_path: bool = True) -> DataFrame:
    """Raw ``.jsonl`` export files under ``root``, one row per line with its 1-based position.

    Each file is read whole and split at line feeds, so line numbers are exact;
    export files are small (one exporter rotation), which keeps a file in one task.
    The host is the folder above the file, as in ``landing/journal/<host>/<file>``.
    """
    files = (
        spark.read.option("pathGlobFilter", "*.jsonl")
        .option("recursiveFileLookup", "true").text(root, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value"),
        )
    )
    # A final line feed ends the last line; it does not start another one.
    body = F.regexp_replace("value", r"\n\z", "")
    lines = files.select("file_path", "landed_at", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    host = F.element_at(F.split("file_path", "/"), -2) if host_from_path else F.lit(None).cast("string")
    return lines.select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        host.alias("host"),
        "landed_at",
        "line",
    )


#: The exporting host is the folder above the file, as in ``landing/journal/<host>/<file>``.
HOST_FOLDER = r"([^/]+)/[^/]+$"


def read_journal_text(spark: SparkSession, path: str, stream: bool = False, host: str = HOST_FOLDER,
                      max_files: int | None = None) -> DataFrame:
    """Lines of raw export files under ``path``: file_path, host, landed_at, line.

    Only a line feed ends a line, so large uncompressed files are split over many tasks;
    that is why lines carry no number.  The first group of the pattern ``host``
    picks the host from a file's path.  ``stream=True`` picks up new files as they land.
    """
    reader = (spark.readStream if stream else spark.read).option("lineSep", "\n").option("recursiveFileLookup", "true")
    if stream and max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # The path comes URL-encoded, with plus signs as they are.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return reader.text(path).select(
        file_path.alias("file_path"),
        F.regexp_extract(file_path, host, 1).alias("host"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def read_cpu_snapshots(spark: SparkSession, path: str, stream: bool = False, max_files: int | None = None,
                       pattern: str | None = None) -> DataFrame:
    """Landed /proc/stat snapshots: host, boot_id (dashed, as read), ts, body (NULL on a failed read), landed_at."""
    return _parquet(spark, path, STAT_SNAPSHOTS, stream, max_files, pattern).select(*STAT_SNAPSHOTS.fieldNames())
