"""Small file-system checks through the session's Hadoop file system (local, HDFS or object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, false for a file or nothing."""
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``."""
    p, fs = _path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents where they are missing."""
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made itself."""
    p, fs = _path(spark, path)
    fs.delete(p, True)
