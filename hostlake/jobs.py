"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input (``journal_lines``,
``stat_snapshots``, ``lake_journal``, ``lake_cpu``, ``cursor_saves``,
``sink_routes``).  Each job returns a DataFrame; jobs that write (ingest,
lake writes, streams) write to a fresh folder under the session's checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake import fs
from hostlake.operators import cpu as C
from hostlake.operators import cross as X
from hostlake.operators import journal as J
from hostlake.operators import journal_reports as R
from hostlake.operators import lake as L
from hostlake.operators import routing as K
from hostlake.plans import incremental as I
from hostlake.plans import ingest as G
from hostlake.plans import upkeep as U
from hostlake.schemas import COUNTERS, CURSOR_SAVES, JOURNAL_COLUMNS, SINK_ROUTES
from hostlake.session import configure, new_work_dir
from hostlake.sources import landing as S
from hostlake.sources import lake as SL
from hostlake.streaming import agent as SA
from hostlake.streaming import ingest as SI
from hostlake.streaming import resume as SR
from hostlake.streaming import state as ST


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _landing(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """Where a stream finds a table: a stream watches a folder, so a table that is a single file is picked out of its own by name."""
    path = _path(folder, name)
    return {"path": path} if fs.is_folder(spark, path) else {"path": folder, "pattern": f"{name}.parquet"}


def lines(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    configure(spark)
    if stream:
        return S.read_journal(spark, stream=True, **_landing(spark, folder, "journal_lines"))
    return S.read_journal(spark, _path(folder, "journal_lines"))


def snapshots(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    configure(spark)
    if stream:
        return S.read_cpu_snapshots(spark, stream=True, **_landing(spark, folder, "stat_snapshots"))
    return S.read_cpu_snapshots(spark, _path(folder, "stat_snapshots"))


def stored_journal(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return SL.read_lake_journal(spark, _path(folder, "lake_journal"))


def stored_cpu(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return SL.read_lake_cpu(spark, _path(folder, "lake_cpu"))


def saves(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(CURSOR_SAVES).parquet(_path(folder, "cursor_saves"))


def routes(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(SINK_ROUTES).parquet(_path(folder, "sink_routes"))


def records(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Accepted landed records, one per (seqnum_id, seqnum) as first landed, with ``columns``."""
    return J.journal_records(lines(spark, folder), columns)


JOURNAL_OUT = ["file_path", "line_no", "host", *JOURNAL_COLUMNS]
WRITTEN_OUT = [*JOURNAL_OUT, "date", "hour"]
CPU_OUT = ["host", "boot_id", "ts", "cpu", *COUNTERS]


# Landed journal lines -------------------------------------------------------

def read_journal(spark, folder):
    return lines(spark, folder)


def parse_journal(spark, folder):
    return J.parse_journal(lines(spark, folder), keep=J.POSITION)


def journal_rejects(spark, folder):
    return J.journal_rejects(lines(spark, folder))


def decode_messages(spark, folder):
    return J.decode_messages(lines(spark, folder))


def residual_fields(spark, folder):
    return J.residual_fields(lines(spark, folder))


def parse_failure_counts(spark, folder):
    return J.parse_failure_counts(lines(spark, folder)).select(
        "host", "lines", "accepted", "gate_failures", "malformed", "warnings"
    )


def dedup_landed_journal(spark, folder):
    return J.dedup_landed_journal(lines(spark, folder))


def resume_after_cursor(spark, folder):
    parsed = J.parse_journal(lines(spark, folder), keep=J.POSITION).select(
        "file_path", "line_no", "host", "seqnum_id", "seqnum", "cursor", "ts"
    )
    return J.resume_after_cursor(parsed, saves(spark, folder)).select(
        "file_path", "line_no", "host", "seqnum_id", "seqnum", "cursor", "ts"
    )


def cursor_consistency(spark, folder):
    parsed = J.parse_journal(lines(spark, folder), keep=["file_path", "line_no"])
    return J.cursor_consistency(parsed).select(
        "file_path", "line_no", "seqnum_id", "seqnum", "cursor", "cursor_sid", "cursor_seq"
    )


def journal_null_rates(spark, folder):
    return R.journal_null_rates(J.parse_journal(lines(spark, folder), keep=[]))


def replay_summary(spark, folder):
    return R.replay_summary(J.parse_journal(lines(spark, folder), keep=["host"]))


def incremental_rounds(spark, folder):
    parsed = J.parse_journal(lines(spark, folder), keep=["file_path", "line_no", "landed_at"])
    return I.incremental_rounds(parsed)


def cursor_table_upsert(spark, folder):
    parsed = J.parse_journal(lines(spark, folder), keep=[])
    return I.cursor_table_upsert(parsed, saves(spark, folder))


# Journal records (first landed copy per key) ---------------------------------

def unit_daily_errors(spark, folder):
    return R.unit_daily_errors(records(spark, folder, ["ts", "systemd_unit", "priority"]))


def priority_counts_by_host(spark, folder):
    return R.priority_counts_by_host(records(spark, folder, ["host", "priority"]))


def top_units_by_volume(spark, folder):
    return R.top_units_by_volume(records(spark, folder, ["ts", "systemd_unit"]))


def identifier_error_share(spark, folder):
    return R.identifier_error_share(records(spark, folder, ["syslog_identifier", "priority"]))


def boot_sessions(spark, folder):
    return R.boot_sessions(records(spark, folder, ["host", "boot_id", "ts", "systemd_unit"])).select(
        "host", "boot_id", "first_ts", "last_ts", "records", "units"
    )


def kernel_messages_by_boot(spark, folder):
    return R.kernel_messages_by_boot(records(spark, folder, ["host", "boot_id", "ts", "transport", "priority"]))


def oom_kills(spark, folder):
    return R.oom_kills(records(spark, folder, ["host", "ts", "transport", "message"]))


def login_failures(spark, folder):
    return R.login_failures(records(spark, folder, ["host", "ts", "syslog_identifier", "message"]))


def landing_delay(spark, folder):
    return R.landing_delay(records(spark, folder, ["host", "ts", "landed_at"]))


def realtime_regressions(spark, folder):
    return R.realtime_regressions(records(spark, folder, ["ts"]))


def error_bursts(spark, folder):
    return R.error_bursts(records(spark, folder, ["host", "ts", "priority", "systemd_unit"])).select(
        "host", "burst_start", "burst_end", "errors", "units"
    )


def residual_key_frequency(spark, folder):
    return R.residual_key_frequency(records(spark, folder, ["host", "fields"]))


def host_identity(spark, folder):
    return R.host_identity(records(spark, folder, ["host", "fields"]))


def approx_distinct_units(spark, folder):
    return R.approx_distinct_units(records(spark, folder, ["host", "systemd_unit"]))


def approx_top_identifiers(spark, folder):
    return R.heavy_identifiers(records(spark, folder, ["ts", "syslog_identifier"]))


def message_templates(spark, folder):
    return R.message_templates(records(spark, folder, ["host", "message", "systemd_unit"]))


def seqnum_gaps(spark, folder):
    landed = J.parse_journal(lines(spark, folder), keep=[]).select("seqnum_id", "seqnum")
    stored = stored_journal(spark, folder).select("seqnum_id", "seqnum")
    return R.seqnum_gaps(landed.unionByName(stored))


def stale_cursors(spark, folder):
    landed = J.parse_journal(lines(spark, folder), keep=[]).select("seqnum_id", "seqnum")
    stored = stored_journal(spark, folder).select("seqnum_id", "seqnum")
    return X.stale_cursors(saves(spark, folder), landed.unionByName(stored))


# CPU snapshots ---------------------------------------------------------------

def read_cpu_snapshots(spark, folder):
    return snapshots(spark, folder)


def parse_cpu(spark, folder):
    return C.parse_cpu(snapshots(spark, folder))


def cpu_rejects(spark, folder):
    return C.cpu_rejects(snapshots(spark, folder))


def sample_failure_streaks(spark, folder):
    return C.sample_failure_streaks(snapshots(spark, folder))


def reconcile_cpu(spark, folder):
    return C.reconcile_cpu(C.parse_cpu(snapshots(spark, folder)))


def _usage(spark, folder):
    return C.cpu_usage(C.parse_cpu(snapshots(spark, folder)))


def cpu_usage(spark, folder):
    return _usage(spark, folder)


def snapshot_cadence(spark, folder):
    return C.snapshot_cadence(snapshots(spark, folder))


def counter_regressions(spark, folder):
    return C.counter_regressions(C.parse_cpu(snapshots(spark, folder)))


def cpu_shares_hourly(spark, folder):
    return C.cpu_shares_hourly(_usage(spark, folder))


def core_busy_spread(spark, folder):
    return C.core_busy_spread(_usage(spark, folder)).select(
        "host", "boot_id", "ts", "n_cores", "max_busy", "min_busy", "spread"
    )


def busiest_hosts(spark, folder):
    return C.busiest_hosts(_usage(spark, folder))


def approx_busy_quantiles(spark, folder):
    return C.busy_quantiles(_usage(spark, folder))


def reboots_by_host(spark, folder):
    return C.reboots_by_host(snapshots(spark, folder))


def cpu_reject_counts(spark, folder):
    return C.cpu_reject_counts(snapshots(spark, folder))


def boot_id_alignment(spark, folder):
    return X.boot_id_alignment(records(spark, folder, ["host", "boot_id"]), snapshots(spark, folder))


def errors_vs_cpu_busy(spark, folder):
    return X.errors_vs_cpu_busy(records(spark, folder, ["host", "ts", "priority"]), cpu_shares_hourly(spark, folder))


def cpu_busy_anomalies(spark, folder):
    train_rows = stored_cpu(spark, folder).where(F.col("cpu") == "all").select(*CPU_OUT)
    train = C.cpu_usage(train_rows)
    return C.busy_anomalies(train, _usage(spark, folder))


# Stored lakes ----------------------------------------------------------------

def read_lake_journal(spark, folder):
    return stored_journal(spark, folder)


def read_lake_cpu(spark, folder):
    return stored_cpu(spark, folder)


def latest_cursors(spark, folder):
    return J.latest_cursors(stored_journal(spark, folder))


def dedup_journal(spark, folder):
    return L.dedup_journal(stored_journal(spark, folder))


SCAN_START = datetime(2026, 3, 3, 0, 0, tzinfo=timezone.utc)
SCAN_END = datetime(2026, 3, 3, 6, 0, tzinfo=timezone.utc)


def scan_time_range(spark, folder):
    rows = L.scan_time_range(stored_journal(spark, folder), SCAN_START, SCAN_END)
    return rows.select("seqnum_id", "seqnum", "ts", "host", "date", "hour", "file_name")


def partition_drift(spark, folder):
    return L.partition_drift(stored_journal(spark, folder))


def lake_unit_daily_errors(spark, folder):
    stored = stored_journal(spark, folder)
    return R.unit_daily_errors(L.dedup_stored_records(stored, ["ts", "systemd_unit", "priority"]))


def lake_cpu_usage(spark, folder):
    rows = stored_cpu(spark, folder).select(*CPU_OUT)
    return C.cpu_usage(rows).select("host", "boot_id", "cpu", "prev_ts", "ts", "total", "busy_ticks", "busy", "valid")


def lake_reconcile_cpu(spark, folder):
    return C.reconcile_cpu(stored_cpu(spark, folder).select(*CPU_OUT))


def lake_file_stats(spark, folder):
    configure(spark)
    from hostlake.schemas import LAKE_CPU_RAW, LAKE_JOURNAL

    j = spark.read.schema(LAKE_JOURNAL).parquet(_path(folder, "lake_journal"))
    c = spark.read.schema(LAKE_CPU_RAW).parquet(_path(folder, "lake_cpu"))
    c = c.withColumn("ts", SL.nanos_to_timestamp(F.col("ts")))
    return L.lake_file_stats(j, c)


def write_lake(spark, folder):
    rows = J.parse_journal(lines(spark, folder), keep=J.POSITION)
    root = new_work_dir(spark, "write-lake")
    return L.write_and_read(rows, root, "journal").select(*WRITTEN_OUT)


def lake_refile(spark, folder):
    root = new_work_dir(spark, "lake-refile")
    out = L.lake_refile(stored_journal(spark, folder), root)
    return out.select(*JOURNAL_COLUMNS, "host", "date", "hour")


# Routing ---------------------------------------------------------------------

def _events(spark, folder):
    journal = J.parse_journal(lines(spark, folder), keep=["host"])
    cpu = C.parse_cpu(snapshots(spark, folder))
    return K.merge_sources({"journal": journal, "cpu": cpu})


def merge_sources(spark, folder):
    return _events(spark, folder)


def route_by_source(spark, folder, profile: str = "default"):
    _, report = K.route_by_source(_events(spark, folder), routes(spark, folder), profile)
    return report


def route_profile_check(spark, folder):
    return K.route_profile_check(routes(spark, folder))


# Batch ingest and incremental jobs ------------------------------------------

def journal_ingest(spark, folder):
    res = G.journal_ingest(lines(spark, folder), new_work_dir(spark, "journal-ingest"))
    return res.rows.select(*WRITTEN_OUT)


def cpu_ingest(spark, folder):
    res = G.cpu_ingest(snapshots(spark, folder), new_work_dir(spark, "cpu-ingest"))
    return res.rows.select(*CPU_OUT, "date", "hour")


def agent_ingest(spark, folder, profile: str = "default"):
    return G.agent_ingest(spark, lines(spark, folder), snapshots(spark, folder), routes(spark, folder),
                          new_work_dir(spark, "agent-ingest"), profile)


def journal_incremental_ingest(spark, folder):
    work = new_work_dir(spark, "incremental")
    out = I.journal_incremental_ingest(lines(spark, folder), stored_journal(spark, folder), saves(spark, folder),
                                       f"{work}/lake", f"{work}/cursors")
    return out.select("file_path", "line_no", "seqnum_id", "seqnum", "cursor", "ts", "date", "hour")


def journal_lake_merge(spark, folder):
    landed = J.dedup_landed_journal(lines(spark, folder))
    return I.journal_lake_merge(landed, stored_journal(spark, folder), new_work_dir(spark, "lake-merge"))


# Streams ---------------------------------------------------------------------

def _ingest_options(spark, folder, source):
    """Reading options of a source's table.  When it is one file, each micro-batch is spread over the cores."""
    place = _landing(spark, folder, {"journal": "journal_lines", "cpu": "stat_snapshots"}[source])
    spread = spark.sparkContext.defaultParallelism if "pattern" in place else None
    return {"landing": place.pop("path"), "spread": spread, **place}


def _stream_ingest(spark, folder, source):
    configure(spark)
    work = new_work_dir(spark, f"{source}-stream")
    handle = SI.run_to_completion(spark, source, out_root=f"{work}/out", checkpoint_root=f"{work}/checkpoint",
                                  **_ingest_options(spark, folder, source))
    return SI.read_ingested(spark, handle)


def journal_ingest_stream(spark, folder):
    return _stream_ingest(spark, folder, "journal").select(*WRITTEN_OUT)


def cpu_ingest_stream(spark, folder):
    return _stream_ingest(spark, folder, "cpu").select(*CPU_OUT, "date", "hour")


def agent_ingest_stream(spark, folder, profile: str = "default"):
    """Both sources side by side under one profile, until all landed input is stored."""
    configure(spark)
    landings = {source: _ingest_options(spark, folder, source) for source in ("journal", "cpu")}
    streams = SA.start_agent(spark, landings, routes(spark, folder), new_work_dir(spark, "agent-stream"), profile, available_now=True)
    SA.supervise(streams)
    return SA.agent_report(spark, routes(spark, folder), streams, profile)


def _changelog(spark, updates: DataFrame, keys: list[str], name: str) -> DataFrame:
    work = new_work_dir(spark, name)
    q = ST.write_changelog(updates, f"{work}/out", f"{work}/checkpoint", name.replace("-", "_"), keys=keys)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return ST.read_changelog(spark, f"{work}/out", keys)


def dedup_journal_stream(spark, folder):
    updates = ST.dedup_updates(lines(spark, folder, stream=True))
    return _changelog(spark, updates, ["seqnum_id", "seqnum"], "dedup-stream").select(
        "seqnum_id", "seqnum", "cursor", "ts", "host"
    )


def dedup_journal_watermark(spark, folder, delay: str = "6 hours"):
    work = new_work_dir(spark, "dedup-watermark")
    df = ST.dedup_within_watermark(lines(spark, folder, stream=True), delay)
    q = (df.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(df.schema).parquet(f"{work}/out")


def unit_error_windows_stream(spark, folder):
    updates = ST.unit_error_window_updates(lines(spark, folder, stream=True))
    return _changelog(spark, updates, ["window_start", "systemd_unit"], "unit-windows").select(
        "window_start", "systemd_unit", "records", "errors"
    )


def snapshot_windows_stream(spark, folder):
    updates = ST.snapshot_window_updates(snapshots(spark, folder, stream=True))
    return _changelog(spark, updates, ["host", "window_start"], "snapshot-windows").select(
        "host", "window_start", "accepted", "rejected"
    )


def failure_counts_stream(spark, folder):
    updates = ST.failure_count_updates(lines(spark, folder, stream=True))
    return _changelog(spark, updates, ["host"], "failure-counts").select(
        "host", "lines", "accepted", "gate_failures", "malformed", "warnings"
    )


def latest_cursors_stream(spark, folder):
    updates = ST.latest_cursor_updates(lines(spark, folder, stream=True))
    return _changelog(spark, updates, ["seqnum_id"], "latest-cursors").select("seqnum_id", "last_seqnum", "cursor")


def resume_after_cursor_stream(spark, folder):
    """Landing records above the positions saved by the time they landed."""
    work = new_work_dir(spark, "resume-stream")
    query = SR.start_resuming(lines(spark, folder, stream=True), lambda session: saves(session, folder), f"{work}/out", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/out").select(*SR.COLUMNS)


def sample_failure_streaks_stream(spark, folder, limit: int = 5):
    """Runs of failed samples, kept up to date while samples land."""
    return ST.join_streaks(_changelog(spark, ST.streak_updates(snapshots(spark, folder, stream=True)), ["host", "boot_id", "day"], "streaks"), limit)


def journal_volume_forecast(spark, folder):
    """Hourly records of each host against its earlier days, and the next day's expected hours."""
    parsed = J.parse_journal(lines(spark, folder), keep=["file_path", "line_no", "host", "landed_at"])
    return R.volume_forecast(R.merged_times(parsed, stored_journal(spark, folder)))


def host_silence_gaps(spark, folder):
    return X.host_silence_gaps(records(spark, folder, ["host", "ts"]), snapshots(spark, folder))


def unit_restart_loops(spark, folder):
    configure(spark)
    raw = S.read_journal(spark, _path(folder, "vm_manager_lines"))
    return R.restart_loops(J.journal_records(raw, ["host", "boot_id", "monotonic_ts", "ts", "message", "fields"]))


def cpu_steal_hotspots(spark, folder):
    configure(spark)
    return C.steal_hotspots(C.cpu_usage(C.parse_cpu(S.read_cpu_snapshots(spark, _path(folder, "vm_snapshots")))))


def logins_after_failures(spark, folder):
    return R.logins_after_failures(records(spark, folder, ["seqnum_id", "seqnum", "host", "ts", "syslog_identifier", "message"]))


def new_error_messages(spark, folder):
    landed = records(spark, folder, ["host", "ts", "priority", "message", "systemd_unit"])
    return R.new_error_messages(landed, stored_journal(spark, folder))


def error_outbreaks(spark, folder):
    return R.error_outbreaks(records(spark, folder, ["host", "ts", "priority", "message", "systemd_unit"]))


def unit_uptime(spark, folder):
    configure(spark)
    raw = S.read_journal(spark, _path(folder, "vm_manager_lines"))
    return R.unit_uptime(J.journal_records(raw, ["seqnum_id", "seqnum", "host", "boot_id", "monotonic_ts", "message", "fields"]))


def fleet_daily_health(spark, folder):
    landed = records(spark, folder, ["host", "ts", "boot_id", "priority", "transport", "syslog_identifier", "message"])
    return X.fleet_daily_health(landed, C.sample_status(snapshots(spark, folder)), _usage(spark, folder))


# Upkeep of stored lakes --------------------------------------------------------

def lake_compaction(spark, folder, target_rows: int = 1_000_000):
    return U.lake_compaction(stored_journal(spark, folder), stored_cpu(spark, folder), new_work_dir(spark, "compaction"), target_rows)


#: CPU samples before this time are thinned to one an hour.
THIN_BEFORE = datetime(2026, 3, 4, tzinfo=timezone.utc)


def cpu_lake_downsample(spark, folder, cutoff: datetime = THIN_BEFORE):
    return U.cpu_lake_downsample(stored_cpu(spark, folder), new_work_dir(spark, "downsample"), cutoff).select(*CPU_OUT, "date", "hour")


def journal_rejects_replay(spark, folder):
    out = U.journal_rejects_replay(lines(spark, folder), stored_journal(spark, folder), new_work_dir(spark, "rejects-replay"))
    return out.select(*WRITTEN_OUT)
