"""hostlake: fleet host telemetry as Spark jobs.

Exported systemd journal records and ``/proc/stat`` snapshots are turned into
typed tables, bad input is quarantined, and rows are written as time-partitioned
zstd Parquet, in batch or with checkpointed Structured Streaming.  On those
tables the package provides resume cursors, de-duplication, CPU usage from
cumulative counters and data-quality reports, all as DataFrame operations.
"""

from hostlake.session import configure

__all__ = ["configure"]
