"""Operators that join journal and CPU data, or cursors and stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.functions import cursor_seq, cursor_sid
from hostlake.operators.journal_reports import is_error, is_failed_login, is_oom_kill


def normalise_boot_id(boot_id):
    """Boot ids without dashes, lower-cased: procfs spells them as dashed UUIDs, the journal as 32 hex digits."""
    return F.lower(F.regexp_replace(boot_id, "-", ""))


def boot_id_alignment(records: DataFrame, snaps: DataFrame) -> DataFrame:
    """Per (host, normalised boot id) from either side: journal records, CPU samples and whether both have some."""
    j = records.where(F.col("boot_id").isNotNull()).groupBy(
        "host", normalise_boot_id(F.col("boot_id")).alias("boot_id")
    ).agg(F.count(F.lit(1)).alias("journal_records"))
    c = snaps.select("host", normalise_boot_id(F.col("boot_id")).alias("boot_id"), "ts").groupBy("host", "boot_id").agg(
        F.countDistinct("ts").alias("cpu_samples")
    )
    out = j.join(c, on=["host", "boot_id"], how="full")
    jr = F.coalesce("journal_records", F.lit(0)).cast("bigint")
    cs = F.coalesce("cpu_samples", F.lit(0)).cast("bigint")
    return out.select("host", "boot_id", jr.alias("journal_records"), cs.alias("cpu_samples"),
                      ((jr > 0) & (cs > 0)).alias("in_both"))


def errors_vs_cpu_busy(records: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per (host, UTC hour) of either side: journal records and errors beside the CPU busy share."""
    j = records.groupBy("host", F.date_trunc("hour", F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_error(F.col("priority"))).alias("errors")
    )
    c = hourly.select("host", "hour_start", "busy")
    out = j.join(c, on=["host", "hour_start"], how="full")
    return out.select("host", "hour_start", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"), "busy")


def stale_cursors(saves: DataFrame, known: DataFrame) -> DataFrame:
    """Classify saved cursors: unreadable, unknown_journal, ahead (beyond the highest known seqnum) or ok.

    ``known`` holds (seqnum_id, seqnum) rows from every place records are
    known; it is reduced to one highest seqnum per journal before the join.
    """
    top = known.groupBy("seqnum_id").agg(F.max("seqnum").alias("_top"))
    read = saves.select("host", "saved_at", "cursor", cursor_sid(F.col("cursor")).alias("cursor_sid"),
                        cursor_seq(F.col("cursor")).alias("cursor_seq"))
    readable = F.col("cursor_sid").isNotNull() & F.col("cursor_seq").isNotNull()
    read = read.select(
        "host", "saved_at", "cursor",
        F.when(readable, F.col("cursor_sid")).alias("cursor_sid"),
        F.when(readable, F.col("cursor_seq")).alias("cursor_seq"),
    )
    j = read.join(top, read["cursor_sid"] == top["seqnum_id"], "left")
    status = (
        F.when(F.col("cursor_sid").isNull(), F.lit("unreadable"))
        .when(F.col("_top").isNull(), F.lit("unknown_journal"))
        .when(F.col("cursor_seq") > F.col("_top"), F.lit("ahead"))
        .otherwise(F.lit("ok"))
    )
    return j.select("host", "saved_at", "cursor", "cursor_sid", "cursor_seq", status.alias("status"))


def host_silence_gaps(records: DataFrame, snaps: DataFrame, min_gap_s: float = 900.0) -> DataFrame:
    """Per host, spans longer than ``min_gap_s`` seconds with neither a journal record nor a CPU sample.

    Both sources' times are merged per host and each time is compared with the
    previous one; the look-back runs per (host, hour) so a busy host is split
    over tasks.  Returns host, gap_start (last time before the silence),
    gap_end (first time after it) and gap_s.
    """
    from hostlake.operators.windows import previous_row

    times = records.select("host", "ts").unionByName(snaps.select("host", "ts")).where(F.col("ts").isNotNull())
    p = previous_row(times, ["host"], "ts", F.date_trunc("hour", F.col("ts")), [])
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    out = p.where(F.col("prev_ts").isNotNull()).withColumn("gap_s", gap).where(F.col("gap_s") > min_gap_s)
    return out.select("host", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), "gap_s")


def fleet_daily_health(records: DataFrame, status: DataFrame, usage: DataFrame) -> DataFrame:
    """Per host and UTC date: errors, memory kills, failed logins, boots, failed samples and CPU load.

    ``records`` are journal records, ``status`` is one row per delivered CPU sample with ``failed``, ``usage`` is
    CPU usage per interval.  A sample fails if one of its deliveries did.  ``busy`` is NULL on days
    without a valid interval, other figures are then 0.  All three are first summed per boot, so one
    shuffle of small rows brings a host's day together.
    """
    day, boot = F.to_date("ts").alias("date"), normalise_boot_id(F.col("boot_id")).alias("boot")
    journal = records.groupBy("host", day, boot).agg(
        F.count("*").alias("records"), F.count_if(is_error(F.col("priority"))).alias("errors"),
        F.count_if(is_oom_kill()).alias("oom_kills"), F.count_if(is_failed_login()).alias("failed_logins"))
    samples = status.groupBy("host", "boot_id", "ts").agg(F.max("failed").alias("failed"))
    samples = samples.groupBy("host", day, boot).agg(F.count("*").alias("samples"), F.count_if("failed").alias("failed_samples"))
    load = usage.where((F.col("cpu") == "all") & F.col("valid")).groupBy("host", day, boot).agg(
        F.sum("busy_ticks").alias("busy_ticks"), F.sum("total").alias("total"))
    parts = journal.unionByName(samples, allowMissingColumns=True).unionByName(load, allowMissingColumns=True)
    counts = ["records", "errors", "oom_kills", "failed_logins", "boots", "samples", "failed_samples"]
    sums = {c: F.countDistinct("boot") if c == "boots" else F.coalesce(F.sum(c), F.lit(0)) for c in counts}
    return parts.groupBy("host", "date").agg(
        *[value.alias(c) for c, value in sums.items()], (F.sum("busy_ticks") / F.sum("total")).alias("busy"))
