"""CPU snapshots: gate, per-CPU rows, failure streaks, balance checks and usage.

A snapshot is one landed row holding a whole ``/proc/stat`` text, so it is
accepted or rejected as a unit without any shuffle: the CPU lines are found
and tokenised with array functions before anything is exploded.  Counters
are cumulative jiffies since boot; usage comes from differences between
consecutive samples of one (host, boot_id, cpu) series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlake.functions.ints import INT64_PATTERN
from hostlake.schemas import COUNTERS

SERIES = ["host", "boot_id", "cpu"]
SAMPLE = ["host", "boot_id", "ts"]


def _cpu_tokens(body: Column) -> Column:
    """Tokens of every CPU line (a line starting with 'cpu' in column 0), in body order."""
    lines = F.filter(F.split(body, "\n"), lambda line: line.startswith("cpu"))
    return F.transform(lines, lambda line: F.filter(F.split(line, "[ \t\r]+"), lambda t: t != ""))


def _good_counter(token: Column) -> Column:
    return token.rlike(INT64_PATTERN) & token.try_cast("bigint").isNotNull()


def _line_fault(tokens: Column) -> Column:
    return (
        F.when(F.size(tokens) < 9, F.lit("too_few_fields"))
        .when(~F.forall(F.slice(tokens, 2, 8), _good_counter), F.lit("bad_counter"))
    )


def classify_snapshots(snaps: DataFrame) -> DataFrame:
    """Snapshots plus ``_toks`` (tokens per CPU line) and ``reason`` (NULL when accepted).

    Reasons: read_error (NULL body), then the first bad CPU line decides
    (too_few_fields, bad_counter), and no_cpu_lines when there is none.
    """
    staged = snaps.select("*", F.explode(F.array(_cpu_tokens(F.col("body")))).alias("_toks"))
    faults = F.filter(F.transform(F.col("_toks"), _line_fault), lambda r: r.isNotNull())
    reason = (
        F.when(F.col("body").isNull(), F.lit("read_error"))
        .when(F.size(F.col("_toks")) == 0, F.lit("no_cpu_lines"))
        .otherwise(F.try_element_at(faults, F.lit(1)))
    )
    return staged.withColumn("reason", reason)


def parse_cpu(snaps: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per CPU line of every accepted snapshot, with the eight counters as bigint.

    ``cpu`` is 'all' for the total line, else the label without 'cpu'.  Rows of
    a snapshot are produced together, so a snapshot yields all its rows or none.
    """
    keep = keep if keep is not None else ["host", "boot_id", "ts"]
    c = classify_snapshots(snaps).where(F.col("reason").isNull())

    def row(t: Column) -> Column:
        label = F.get(t, 0)
        cpu = F.when(label == "cpu", F.lit("all")).otherwise(F.substr(label, F.lit(4)))
        values = [F.get(t, i + 1).try_cast("bigint").alias(name) for i, name in enumerate(COUNTERS)]
        return F.struct(cpu.alias("cpu"), *values)

    return c.select(*keep, F.inline(F.transform(F.col("_toks"), row)))


def cpu_rejects(snaps: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Whole snapshots that are not accepted, with their reason and raw body; repeats included."""
    keep = keep if keep is not None else ["host", "boot_id", "ts"]
    c = classify_snapshots(snaps).where(F.col("reason").isNotNull())
    return c.select(*keep, "reason", "body")


def sample_status(snaps: DataFrame) -> DataFrame:
    """Per delivery: host, boot_id, ts and ``failed`` (rejected)."""
    c = classify_snapshots(snaps)
    return c.select("host", "boot_id", "ts", F.col("reason").isNotNull().alias("failed"))


def failure_streaks(status: DataFrame, limit: int = 5) -> DataFrame:
    """Runs of consecutive failed samples per (host, boot_id) from per-delivery ``failed`` flags.

    A sample (distinct host, boot_id, ts) fails when any delivery failed.  A
    success resets the run; ``tripped`` marks runs longer than ``limit``.  One
    shuffle on (host, boot_id) serves the sample grouping, the run window and
    the run totals; a boot's samples are bounded by its uptime.
    """
    by_boot = status.repartition("host", "boot_id")
    samples = by_boot.groupBy("host", "boot_id", "ts").agg(F.max(F.col("failed").cast("int")).alias("failed"))
    w = Window.partitionBy("host", "boot_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = samples.withColumn("run", F.sum(1 - F.col("failed")).over(w)).where(F.col("failed") == 1)
    out = runs.groupBy("host", "boot_id", "run").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("failures")
    )
    return out.select("host", "boot_id", "first_ts", "last_ts", "failures", (F.col("failures") > limit).alias("tripped"))


def sample_failure_streaks(snaps: DataFrame, limit: int = 5) -> DataFrame:
    """Failure runs per boot straight from landed snapshots; the sixth failure in a row trips."""
    return failure_streaks(sample_status(snaps), limit)


def _distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows, hash-partitioned on ``keys`` so later windows or groups on them reuse the shuffle."""
    return df.repartition(*keys).distinct()


def _is_core(cpu: Column) -> Column:
    return cpu.rlike(r"^[0-9]+$")


def reconcile_cpu(cpu: DataFrame) -> DataFrame:
    """Per sample and counter: total ('all'), sum and count of cores, diff, and ok when 0 <= diff <= n_cores."""
    d = _distinct_by(cpu, SAMPLE)
    core = _is_core(F.col("cpu"))
    aggs = [F.count_if(core).alias("n_cores")]
    for c in COUNTERS:
        aggs.append(F.max(F.when(F.col("cpu") == "all", F.col(c))).alias(f"t_{c}"))
        aggs.append(F.try_sum(F.when(core, F.col(c))).alias(f"s_{c}"))
    per = d.groupBy(*SAMPLE).agg(*aggs)
    long = per.select(
        *SAMPLE, "n_cores",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("counter"), F.col(f"t_{c}").alias("total"), F.col(f"s_{c}").alias("core_sum"))
            for c in COUNTERS
        ])),
    )
    core_sum = F.coalesce(F.col("core_sum"), F.lit(0).cast("bigint"))
    diff = F.try_subtract(F.col("total"), core_sum)
    return long.select(
        *SAMPLE, "counter", "total", core_sum.alias("core_sum"), F.col("n_cores").cast("bigint").alias("n_cores"),
        diff.alias("diff"),
        F.coalesce(F.col("total").isNotNull() & (diff >= 0) & (diff <= F.col("n_cores")), F.lit(False)).alias("ok"),
    )


def cpu_intervals(cpu: DataFrame) -> DataFrame:
    """Consecutive-sample intervals of each (host, boot_id, cpu) series of distinct CPU rows.

    Carries prev_<counter>, d_<counter>, total, busy_ticks, busy and valid.
    A series' first sample has no interval.  Distinct rows and the window
    share one shuffle on the series key.
    """
    d = _distinct_by(cpu, SERIES)
    w = Window.partitionBy(*SERIES).orderBy("ts")
    lagged = d.select(
        *SERIES, "ts", *COUNTERS,
        F.lag("ts").over(w).alias("prev_ts"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in COUNTERS],
    ).where(F.col("prev_ts").isNotNull())
    deltas = {c: F.try_subtract(F.col(c), F.col(f"prev_{c}")) for c in COUNTERS}
    out = lagged.select("*", *[deltas[c].alias(f"d_{c}") for c in COUNTERS])
    total = F.col("d_user")
    for c in COUNTERS[1:]:
        total = F.try_add(total, F.col(f"d_{c}"))
    out = out.withColumn("total", total)
    out = out.withColumn("busy_ticks", F.try_subtract(F.try_subtract(F.col("total"), F.col("d_idle")), F.col("d_iowait")))
    negative = F.exists(F.array(*[F.col(f"d_{c}") for c in COUNTERS]), lambda x: x < 0)
    valid = F.coalesce(~negative & (F.col("total") != 0), F.lit(False))
    out = out.withColumn("valid", valid)
    return out.withColumn("busy", F.when(F.col("valid"), F.col("busy_ticks") / F.col("total")))


USAGE_COLUMNS = [
    "host", "boot_id", "cpu", "prev_ts", "ts", *[f"d_{c}" for c in COUNTERS], "total", "busy_ticks", "busy", "valid",
]


def cpu_usage(cpu: DataFrame) -> DataFrame:
    """Per-interval counter deltas, total, busy ticks and busy share; busy is NULL for invalid intervals."""
    return cpu_intervals(cpu).select(*USAGE_COLUMNS)


def counter_regressions(cpu: DataFrame) -> DataFrame:
    """Intervals and counters whose cumulative value went backwards within one boot."""
    iv = cpu_intervals(cpu)
    long = iv.select(
        "host", "boot_id", "cpu", "ts",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("counter"), F.col(f"prev_{c}").alias("prev_value"), F.col(c).alias("value"),
                     F.col(f"d_{c}").alias("_d"))
            for c in COUNTERS
        ])),
    )
    bad = long.where(F.col("_d") < 0)
    return bad.select("host", "boot_id", "cpu", "ts", "counter", "prev_value", "value",
                      F.try_subtract(F.col("prev_value"), F.col("value")).alias("drop"))


def _valid_total(usage: DataFrame) -> DataFrame:
    return usage.where((F.col("cpu") == "all") & F.col("valid"))


def cpu_shares_hourly(usage: DataFrame) -> DataFrame:
    """Per host and UTC hour of valid 'all' intervals: intervals, ticks and the busy/user/system/iowait/steal shares."""
    v = _valid_total(usage).withColumn("hour_start", F.date_trunc("hour", F.col("ts")))
    agg = v.groupBy("host", "hour_start").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("total").alias("ticks"),
        F.sum("busy_ticks").alias("_busy"),
        F.sum("d_user").alias("_user"),
        F.sum("d_system").alias("_system"),
        F.sum("d_iowait").alias("_iowait"),
        F.sum("d_steal").alias("_steal"),
    )
    shares = [(F.col(f"_{n}") / F.col("ticks")).alias(n) for n in ("busy", "user", "system", "iowait", "steal")]
    return agg.select("host", "hour_start", "intervals", "ticks", *shares)


def core_busy_spread(usage: DataFrame) -> DataFrame:
    """Per (host, boot_id, ts) with valid core intervals: their count and the busiest minus idlest core share."""
    cores = usage.where(_is_core(F.col("cpu")) & F.col("valid"))
    agg = cores.groupBy("host", "boot_id", "ts").agg(
        F.count(F.lit(1)).alias("n_cores"), F.max("busy").alias("max_busy"), F.min("busy").alias("min_busy")
    )
    return agg.withColumn("spread", F.col("max_busy") - F.col("min_busy"))


def busiest_hosts(usage: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` hosts by busy share over all valid 'all' intervals, ties by host name."""
    per = _valid_total(usage).groupBy("host").agg(F.sum("busy_ticks").alias("_b"), F.sum("total").alias("ticks"))
    per = per.withColumn("busy", F.col("_b") / F.col("ticks"))
    ranked = per.orderBy(F.col("busy").desc(), F.col("host").asc()).limit(top)
    w = Window.orderBy(F.col("busy").desc(), F.col("host").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "host", "busy", "ticks")


def busy_quantiles(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per host: exact count of valid 'all' intervals and approximate p50, p90, p99 of busy.

    ``percentile_approx`` merges fixed-size summaries, so a busy host is
    combined map-side; ``accuracy`` bounds the rank error at n / accuracy.
    """
    v = _valid_total(usage)
    agg = v.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("busy", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("host", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def snapshot_cadence(snaps: DataFrame) -> DataFrame:
    """Per boot: samples (distinct ts, accepted or not), first and last ts, shortest and longest gap in seconds."""
    s = snaps.select("host", "boot_id", "ts").repartition("host", "boot_id").distinct()
    w = Window.partitionBy("host", "boot_id").orderBy("ts")
    gaps = s.withColumn("_gap", (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))) / 1e6)
    return gaps.groupBy("host", "boot_id").agg(
        F.count(F.lit(1)).alias("samples"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("_gap").alias("min_gap_s"), F.max("_gap").alias("max_gap_s"),
    )


def reboots_by_host(snaps: DataFrame) -> DataFrame:
    """Per host: distinct boots, reboots, and the boot of the latest sample (smallest id on a tie)."""
    latest = F.min(F.struct(F.bitwise_not(F.unix_micros("ts")).alias("k"), F.col("boot_id").alias("b")))
    agg = snaps.groupBy("host").agg(F.countDistinct("boot_id").alias("boots"), latest.alias("_l"))
    return agg.select(
        "host", "boots", (F.col("boots") - 1).alias("reboots"), F.col("_l.b").alias("last_boot_id"),
        F.timestamp_micros(F.bitwise_not(F.col("_l.k"))).alias("last_ts"),
    )


def cpu_reject_counts(snaps: DataFrame) -> DataFrame:
    """Per host and reason: rejected deliveries, the host's total deliveries and the share."""
    c = classify_snapshots(snaps).select("host", "reason")
    per = c.groupBy("host", "reason").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("host")
    per = per.withColumn("samples", F.sum("n").over(w))
    rej = per.where(F.col("reason").isNotNull())
    return rej.select("host", "reason", F.col("n").alias("rejects"), "samples",
                      (F.col("n") / F.col("samples")).alias("share"))


def busy_anomalies(train: DataFrame, score: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Flag intervals whose busy share is more than ``threshold`` standard deviations from the host's norm.

    ``train`` and ``score`` are interval frames (as ``cpu_usage``); only valid
    'all' intervals are used.  The model is one row per host, joined back on
    host (broadcast by the runtime size check when small).
    """
    model = _valid_total(train).groupBy("host").agg(F.avg("busy").alias("mean"), F.stddev_pop("busy").alias("std"))
    model = model.where(F.col("std") > 0)
    s = _valid_total(score).join(model, on="host", how="inner")
    s = s.withColumn("z", (F.col("busy") - F.col("mean")) / F.col("std"))
    return s.where(F.abs(F.col("z")) > threshold).select("host", "boot_id", "ts", "busy", "mean", "std", "z")


def steal_hotspots(usage: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Per host and UTC hour with an interval whose steal share exceeds ``threshold``: how many, the highest, and the hour's share."""
    share = F.col("d_steal") / F.col("total")
    hours = _valid_total(usage).groupBy("host", F.date_trunc("hour", F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("intervals"), F.count_if(share > threshold).alias("hot_intervals"),
        F.max(share).alias("max_steal"), (F.sum("d_steal") / F.sum("total")).alias("steal"),
    )
    return hours.where(F.col("hot_intervals") > 0)
