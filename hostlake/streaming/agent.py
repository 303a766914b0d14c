"""Several sources ingested side by side, each with the limits of its route.

Every source has its own lake, rejects and checkpoints.  When one fails, the
others run on; the failure is raised once all have ended.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from hostlake import fs
from hostlake.operators.routing import profile_routes
from hostlake.plans.cursors import read_cursor_table
from hostlake.streaming.ingest import IngestStream, start_ingest


class SourcesFailed(RuntimeError):
    """One or more sources ended with an error; ``failures`` has the message of each."""

    def __init__(self, failures: dict[str, str]) -> None:
        super().__init__("; ".join(f"{source} ingest failed: {why}" for source, why in failures.items()))
        self.failures = failures


def start_agent(spark: SparkSession, landings: dict[str, dict], routes: DataFrame, out_root: str,
                profile: str = "default", available_now: bool = False) -> dict[str, IngestStream]:
    """Start the ingest of every source that the profile registers and ``landings`` can supply.

    ``landings`` holds the ``landing`` folder and other reading options of ``start_ingest``
    per source.  A route's ``max_rows`` caps files and its ``max_age_ms`` is the time
    between writes.  An invalid profile raises ``InvalidProfile`` before anything starts.
    """
    registered = [r for r in profile_routes(routes, profile) if r["source"] in landings]
    root, started = out_root.rstrip("/"), {}
    for route in registered:
        source = route["source"]
        started[source] = start_ingest(
            spark, source, out_root=f"{root}/{source}", checkpoint_root=f"{root}/{source}/checkpoint",
            max_rows=int(route["max_rows"]), trigger=f"{int(route['max_age_ms'])} milliseconds",
            available_now=available_now, **landings[source],
        )
    return started


def supervise(streams: dict[str, IngestStream], pause: float = 0.5) -> None:
    """Watch running sources until all have ended; raises ``SourcesFailed`` if any failed.

    The remaining queries of a failed source are stopped, those of other sources are not.
    """
    running, failures = dict(streams), {}
    while running:
        for source, stream in list(running.items()):
            failure = stream.failure()
            if failure is None and stream.ended():
                try:
                    stream.finish()
                except Exception as error:  # the cursors of the last rows could not be saved
                    failure = str(error)
            elif failure is None:
                continue
            if failure is not None:
                stream.stop()
                failures[source] = failure
            del running[source]
        time.sleep(pause if running else 0)
    if failures:
        raise SourcesFailed(failures)


def agent_report(spark: SparkSession, routes: DataFrame, streams: dict[str, IngestStream], profile: str = "default") -> DataFrame:
    """Per source of the profile: its limits, rows written and rejected, and journals with a saved cursor."""
    report = []
    for route in profile_routes(routes, profile):
        stream = streams.get(route["source"])
        counts = [0, 0, 0]
        if stream:
            stored = [p for p in (stream.lake, stream.rejects) if fs.exists(spark, f"{p}/_spark_metadata/0")]
            counts[:2] = [spark.read.schema("date string").parquet(p).count() if p in stored else 0 for p in (stream.lake, stream.rejects)]
            cursors = read_cursor_table(spark, stream.cursors) if stream.cursors else None
            counts[2] = cursors.count() if cursors is not None else 0
        report.append((route["source"], route["max_rows"], route["max_age_ms"], *counts))
    return spark.createDataFrame(report, "source string, max_rows bigint, max_age_ms bigint, written bigint, rejected bigint, cursors bigint")
