"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Run-time SQL settings: UTC calendar for date/hour, last value wins for a
# repeated JSON key, microsecond zstd Parquet, and no calendar rebasing of
# old timestamps (dirty clocks can sit far in the past).
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    # De-duplication keys of a long-running stream outgrow the heap; RocksDB keeps them on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job output.

    The cluster names it in ``spark.checkpoint.dir``; only when that is unset
    (a local session) is a fresh folder created and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        if not root:
            root = tempfile.mkdtemp(prefix="hostlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    root = work_root(spark).rstrip("/")
    path = f"{root}/hostlake/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
