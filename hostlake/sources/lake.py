"""The stored lakes: ``source=<name>/date=YYYY-MM-DD/hour=HH/*.parquet``.

Only finished files count: a writer publishes ``<name>.parquet`` by renaming a
``.parquet.tmp``, so torn temp files are skipped by a file-name filter instead of
being deleted.  One source is read at a time, never the lake root, because the
two sources have different schemas.  The agent writes CPU times as untagged
nanoseconds; those are read as bigint and converted, rounding down to
microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StringType, StructField, StructType

from hostlake.schemas import CPU_TABLE, JOURNAL_WRITTEN, LAKE_CPU_RAW, LAKE_JOURNAL


def stored_only(file_name: Column) -> Column:
    """True for rows of committed files (``*.parquet``), false for torn ``*.parquet.tmp`` ones."""
    return file_name.endswith(".parquet")


def nanos_to_timestamp(ns: Column) -> Column:
    """Nanoseconds since the epoch to a UTC timestamp, rounded down to microseconds.

    The division runs on decimals, which keep every digit; a double would not.
    """
    micros = F.floor(ns.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")
    return F.timestamp_micros(micros)


def read_lake_journal(spark: SparkSession, path: str) -> DataFrame:
    """Stored journal rows of a flat lake table (one row per stored row, copies included).

    Rows of torn ``.parquet.tmp`` files are dropped; date stays text and hour keeps two digits.
    """
    df = spark.read.schema(LAKE_JOURNAL).parquet(path)
    return df.where(stored_only(F.col("file_name")))


def read_lake_cpu(spark: SparkSession, path: str) -> DataFrame:
    """Stored CPU rows of a flat lake table, ts converted from nanoseconds; torn files dropped."""
    df = spark.read.schema(LAKE_CPU_RAW).parquet(path).where(stored_only(F.col("file_name")))
    return df.withColumn("ts", nanos_to_timestamp(F.col("ts")))


def read_lake(spark: SparkSession, root: str, source: str, schema: StructType | None = None,
              ts_unit: str = "micros", stream: bool = False) -> DataFrame:
    """Committed files of one source of a partitioned lake under ``root``.

    ``schema`` is the stored row schema without the partition columns; it
    defaults to what ``write_lake`` stores for that source.  ``date`` and
    ``hour`` come from the folder names as text (``hour=03`` stays ``'03'``).
    ``ts_unit='nanos'`` reads lakes written with untagged nanosecond times.
    """
    base = f"{root.rstrip('/')}/source={source}"
    rows = schema or (JOURNAL_WRITTEN if source == "journal" else CPU_TABLE)
    fields = [
        StructField("ts", LongType(), True) if (f.name == "ts" and ts_unit == "nanos") else f
        for f in rows.fields
        if f.name not in ("date", "hour")
    ]
    full = StructType(fields + [StructField("date", StringType(), True), StructField("hour", StringType(), True)])
    reader = (spark.readStream if stream else spark.read).schema(full)
    df = reader.option("pathGlobFilter", "*.parquet").option("basePath", base).parquet(base)
    if ts_unit == "nanos":
        df = df.withColumn("ts", nanos_to_timestamp(F.col("ts")))
    return df


def lake_file_names(df: DataFrame) -> DataFrame:
    """Add ``file_name``, the stored file each row came from."""
    return df.withColumn("file_name", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
