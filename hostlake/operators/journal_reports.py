"""Reports over journal records.

Unless a report says otherwise, records are the accepted landed lines with
replayed copies removed: one row per (seqnum_id, seqnum), taken from the first
landed copy (``journal_records``).  Aggregates group after that one shuffle on
the record key and combine map-side, so a busy host or unit is summed in
every task before its rows meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlake.functions import variant_string
from hostlake.operators.windows import gap_sessions, previous_row
from hostlake.schemas import JOURNAL_OPTIONAL


def is_error(priority: Column) -> Column:
    """Error records: priority at most 3 (NULL is not an error)."""
    return F.coalesce(priority <= 3, F.lit(False))


def unit_daily_errors(records: DataFrame) -> DataFrame:
    """Per UTC date of ts and systemd unit (NULL its own group): records and errors."""
    return records.groupBy(F.to_date("ts").alias("date"), "systemd_unit").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_error(F.col("priority"))).alias("errors")
    )


def priority_counts_by_host(records: DataFrame) -> DataFrame:
    """Per host and priority (NULL for missing or invalid): records."""
    return records.groupBy("host", "priority").agg(F.count(F.lit(1)).alias("records"))


def top_units_by_volume(records: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC date, the ``top`` systemd units by records (ties by unit text), ranked from 1."""
    per = records.where(F.col("systemd_unit").isNotNull()).groupBy(
        F.to_date("ts").alias("date"), "systemd_unit"
    ).agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("date").orderBy(F.col("records").desc(), F.col("systemd_unit").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("date", "rank", "systemd_unit", "records")


def identifier_error_share(records: DataFrame) -> DataFrame:
    """Per syslog identifier (NULL its own group): records, errors and error share."""
    agg = records.groupBy("syslog_identifier").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_error(F.col("priority"))).alias("errors")
    )
    return agg.withColumn("error_share", F.col("errors") / F.col("records"))


def boot_sessions(records: DataFrame) -> DataFrame:
    """Per (host, boot_id) seen in the journal: first and last ts, records and distinct units."""
    r = records.where(F.col("boot_id").isNotNull())
    return r.groupBy("host", "boot_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("records"), F.countDistinct("systemd_unit").alias("units"),
    )


def kernel_messages_by_boot(records: DataFrame) -> DataFrame:
    """Per (host, boot_id): kernel-transport records, kernel errors and the earliest kernel record."""
    r = records.where((F.col("transport") == "kernel") & F.col("boot_id").isNotNull())
    return r.groupBy("host", "boot_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_error(F.col("priority"))).alias("errors"),
        F.min("ts").alias("first_ts"),
    )


def is_oom_kill() -> Column:
    """Kernel records of a process killed for lack of memory."""
    return (F.col("transport") == "kernel") & F.col("message").contains("Out of memory: Killed process")


def is_failed_login() -> Column:
    """SSH records of a failed password attempt."""
    return (F.col("syslog_identifier") == "sshd") & F.col("message").startswith("Failed password for ")


def oom_kills(records: DataFrame) -> DataFrame:
    """Per host and UTC date: kernel out-of-memory kills."""
    r = records.where(is_oom_kill())
    return r.groupBy("host", F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("kills"))


def login_failures(records: DataFrame) -> DataFrame:
    """Per client address: failed SSH password attempts, distinct hosts, first and last time."""
    r = records.where(is_failed_login())
    addr = F.regexp_extract(F.col("message"), r" from (\S+)", 1)
    r = r.withColumn("address", F.when(F.col("message").contains(" from "), addr)).where(
        F.col("address").isNotNull() & (F.col("address") != "")
    )
    return r.groupBy("address").agg(
        F.count(F.lit(1)).alias("attempts"), F.countDistinct("host").alias("hosts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def landing_delay(records: DataFrame) -> DataFrame:
    """Per host: records, average and largest landing delay in seconds, and records over an hour late."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("ts")) / 1e6
    r = records.withColumn("_delay", delay)
    return r.groupBy("host").agg(
        F.count(F.lit(1)).alias("records"), F.avg("_delay").alias("avg_delay_s"),
        F.max("_delay").alias("max_delay_s"), F.count_if(F.col("_delay") > 3600).alias("late"),
    )


def journal_null_rates(journal: DataFrame) -> DataFrame:
    """Per optional journal column: rows, NULL rows and their share (copies included)."""
    agg = journal.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in JOURNAL_OPTIONAL],
    )
    long = agg.select(
        "rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in JOURNAL_OPTIONAL])),
    )
    return long.select("column_name", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_share"))


def replay_summary(journal: DataFrame) -> DataFrame:
    """Per host of accepted lines: lines, distinct records, copies and copy share."""
    agg = journal.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("seqnum_id", "seqnum").alias("records")
    )
    agg = agg.withColumn("copies", F.col("lines") - F.col("records"))
    return agg.withColumn("copy_share", F.col("copies") / F.col("lines"))


def _fields_variant(records: DataFrame) -> DataFrame:
    return records.withColumn("_f", F.try_parse_json(F.col("fields")))


def residual_key_frequency(records: DataFrame) -> DataFrame:
    """Per residual key: records holding it, distinct hosts, and records where its value is not a JSON string."""
    f = _fields_variant(records).select(
        "host", F.explode(F.try_variant_get(F.col("_f"), "$", "map<string,variant>")).alias("key", "_value")
    )
    f = f.withColumn("_non_string", F.schema_of_variant(F.col("_value")) != "STRING")
    return f.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("host").alias("hosts"),
        F.count_if(F.col("_non_string")).alias("non_string"),
    )


def host_identity(records: DataFrame) -> DataFrame:
    """Per host: sorted distinct machine ids, case-folded sorted host names, and records without a machine id."""
    f = _fields_variant(records)
    f = f.select(
        "host",
        variant_string(F.col("_f"), "_MACHINE_ID").alias("_mid"),
        F.lower(variant_string(F.col("_f"), "_HOSTNAME")).alias("_hn"),
    )
    return f.groupBy("host").agg(
        F.array_sort(F.collect_set("_mid")).alias("machine_ids"),
        F.array_sort(F.collect_set("_hn")).alias("hostnames"),
        F.count_if(F.col("_mid").isNull()).alias("records_without_id"),
    )


def seqnum_gaps(seqnums: DataFrame) -> DataFrame:
    """Per seqnum_id of (seqnum_id, seqnum) rows: lowest and highest, distinct seen and missing numbers."""
    d = seqnums.select("seqnum_id", "seqnum").distinct()
    agg = d.groupBy("seqnum_id").agg(
        F.min("seqnum").alias("min_seqnum"), F.max("seqnum").alias("max_seqnum"), F.count(F.lit(1)).alias("seen")
    )
    span = F.try_add(F.try_subtract(F.col("max_seqnum"), F.col("min_seqnum")), F.lit(1))
    return agg.withColumn("missing", F.try_subtract(span, F.col("seen")))


SEQ_BUCKET = 1 << 16


def realtime_regressions(records: DataFrame) -> DataFrame:
    """Records whose ts is earlier than that of the record with the next lower seqnum of their journal."""
    bucket = F.floor(F.col("seqnum") / F.lit(SEQ_BUCKET))
    # With null keys out before the rows are used twice, both uses have the same plan and share one parse.
    records = records.where("seqnum_id is not null and seqnum is not null")
    p = previous_row(records.select("seqnum_id", "seqnum", "ts"), ["seqnum_id"], "seqnum", bucket, ["ts"])
    back = p.where(F.col("prev_seqnum").isNotNull() & (F.col("ts") < F.col("prev_ts")))
    return back.select(
        "seqnum_id", "seqnum", "ts", "prev_seqnum", "prev_ts",
        ((F.unix_micros("prev_ts") - F.unix_micros("ts")) / 1e6).alias("step_back_s"),
    )


def error_bursts(records: DataFrame, quiet_s: float = 60.0) -> DataFrame:
    """Per host, error records grouped into bursts split by more than ``quiet_s`` seconds without errors."""
    errors = records.where(is_error(F.col("priority"))).select("host", "ts", "systemd_unit")
    s = gap_sessions(errors, ["host"], "ts", quiet_s, F.date_trunc("hour", F.col("ts")))
    return s.groupBy("host", F.col("session_start").alias("burst_start")).agg(
        F.max("ts").alias("burst_end"), F.count(F.lit(1)).alias("errors"), F.countDistinct("systemd_unit").alias("units")
    )


def approx_distinct_units(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per host: HyperLogLog++ estimate of distinct systemd units and the exact record count."""
    return records.groupBy("host").agg(
        F.approx_count_distinct("systemd_unit", rsd).alias("units_estimate"), F.count(F.lit(1)).alias("records")
    )


def heavy_identifiers(records: DataFrame, share: float = 0.05) -> DataFrame:
    """Per UTC date, syslog identifiers holding at least ``share`` of the day's records.

    Counts per (date, identifier) combine map-side, so the only rows that meet
    in a shuffle are one partial count per task and identifier; that is
    cheaper than a sketch here and exact, which is within any sketch's bounds.
    """
    per = records.groupBy(F.to_date("ts").alias("date"), "syslog_identifier").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("date")
    per = per.withColumn("day_records", F.sum("n").over(w))
    hot = per.where(F.col("syslog_identifier").isNotNull() & (F.col("n") >= F.lit(share) * F.col("day_records")))
    return hot.select("date", "syslog_identifier", F.col("n").alias("est_records"), "day_records")


# Variable parts of log messages, masked in this order to form templates.
TEMPLATE_MASKS = [
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<uuid>"),
    (r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?\b", "<ip>"),
    (r"\b(?=[a-fA-F]*[0-9])(?=[0-9]*[a-fA-F])[0-9a-fA-F]++\b", "<hex>"),
    (r"(?:/[^\s/\"']+){2,}", "<path>"),
    (r"\"[^\"]*\"", "<str>"),
    (r"[-+]?\b[0-9]+(?:\.[0-9]+)?\b", "<num>"),
]


def message_template(message: Column) -> Column:
    """Mask UUIDs, addresses, hex ids, paths, quoted text and numbers, then squeeze white space."""
    t = message
    for pattern, token in TEMPLATE_MASKS:
        t = F.regexp_replace(t, pattern, token)
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def message_templates(records: DataFrame) -> DataFrame:
    """Per (template, systemd unit): records, distinct hosts, and the smallest message as an example."""
    r = records.where(F.col("message").isNotNull()).withColumn("template", message_template(F.col("message")))
    return r.groupBy("template", "systemd_unit").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("host").alias("hosts"), F.min("message").alias("example")
    )


def restart_loops(records: DataFrame, gap_s: int = 60) -> DataFrame:
    """Runs of two or more start and stop messages of one unit in one boot, each less than ``gap_s`` seconds after the last.

    ``records`` are the service manager's; the unit is their ``UNIT`` field.  The
    order is that of the monotonic clock, so steps of the wall clock do not matter.
    """
    r = _fields_variant(records.where(F.col("message").startswith("Started ") | F.col("message").startswith("Stopped ")))
    r = r.select("host", "boot_id", variant_string(F.col("_f"), "UNIT").alias("unit"), "monotonic_ts", "ts",
                 F.timestamp_micros("monotonic_ts").alias("_uptime"), F.col("message").startswith("Started ").alias("_started"))
    r = r.where(F.col("boot_id").isNotNull() & F.col("unit").isNotNull())
    longest = (gap_s * 1_000_000 - 0.5) / 1_000_000
    s = gap_sessions(r, ["host", "boot_id", "unit"], "_uptime", longest, F.date_trunc("hour", F.col("_uptime")))
    runs = s.groupBy("host", "boot_id", "unit", "session_start").agg(
        F.min("monotonic_ts").alias("start_monotonic"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if("_started").alias("starts"), F.count_if(~F.col("_started")).alias("stops"),
    )
    return runs.where(F.col("starts") + F.col("stops") > 1).drop("session_start")


def logins_after_failures(records: DataFrame, within_s: int = 3600) -> DataFrame:
    """Accepted SSH logins whose address failed a password on any host in the ``within_s`` seconds before.

    Each failure counts from just after its own time until ``within_s`` later, and its host
    counts until then or until the same host's next failure.  Beginnings and ends become +1 and -1
    in time order, so a running sum answers every login and a burst of failures costs no more than its
    sorting.  Work is split by address and time slice; failures are also in the slice after their own.
    """
    address = F.when(F.col("message").contains(" from "), F.regexp_extract("message", r" from (\S+)", 1))
    failed = F.col("message").startswith("Failed password for ")
    r = records.where((F.col("syslog_identifier") == "sshd") & (failed | F.col("message").startswith("Accepted ")))
    r = r.select("seqnum_id", "seqnum", "host", "ts", address.alias("address"), failed.alias("_failed"), F.unix_micros("ts").alias("_us"))
    span = within_s * 1_000_000
    own = F.floor(F.col("_us") / span)
    r = r.where("address <> ''").withColumn("_slice", F.explode(F.when(F.col("_failed"), F.array(own, own + 1)).otherwise(F.array(own))))
    same_host = Window.partitionBy("address", "_slice", "_failed", "host").orderBy("_us")
    r = r.repartition("address", "_slice").withColumn("_next", F.lead("_us").over(same_host))
    step = lambda at, failures, hosts, last: F.struct(
        at.alias("_at"), F.lit(failures).alias("_f"), F.lit(hosts).alias("_h"), last.alias("_last"))
    us, never = F.col("_us"), F.lit(None).cast("timestamp")
    steps = F.array(step(us, 1, 1, F.col("ts")), step(us + span, -1, 0, never), step(F.least("_next", us + span), 0, -1, never))
    r = r.select("*", F.inline(F.when(F.col("_failed"), steps).otherwise(F.array(step(us, 0, 0, never)))))
    # A login comes before the steps of its own moment: they count only for later ones.
    before = Window.partitionBy("address", "_slice").orderBy("_at", "_failed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = r.select(
        "seqnum_id", "seqnum", "host", "ts", "address", "_failed", F.sum("_f").over(before).alias("failures"),
        F.sum("_h").over(before).alias("failed_hosts"), F.max("_last").over(before).alias("last_failure_ts"),
    )
    return seen.where(~F.col("_failed") & (F.col("failures") > 0)).drop("_failed")


def signed_errors(records: DataFrame) -> DataFrame:
    """Error records that have a message, with its ``signature``: the message with numbers masked."""
    kept = records.where(is_error(F.col("priority")) & F.col("message").isNotNull())
    return kept.withColumn("signature", F.regexp_replace("message", "[0-9]+", "#"))


def new_error_messages(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Kinds of error message (digits masked) per systemd unit that are in ``landed`` but not in ``stored``."""
    new = signed_errors(landed).groupBy("systemd_unit", "signature").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("host").alias("hosts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    known = signed_errors(stored).select(F.col("systemd_unit").alias("_unit"), F.col("signature").alias("_signature")).distinct()
    return new.join(known, F.col("systemd_unit").eqNullSafe(F.col("_unit")) & (F.col("signature") == F.col("_signature")), "left_anti")


def error_outbreaks(records: DataFrame, window_s: int = 3600, min_hosts: int = 3) -> DataFrame:
    """Times at which errors of one kind came from ``min_hosts`` hosts or more within ``window_s`` seconds.

    A kind is a systemd unit (none is one too) and a signature.  Each error makes its host count from its own
    time until ``window_s`` later, or until the host's next error of that kind.  These beginnings and ends,
    summed in time order, give the number of hosts at every error without comparing errors with each other.
    Work is split by kind and time slice; errors are also in the slice after their own.  Widespread errors at
    most ``window_s`` apart are one outbreak.
    """
    span = window_s * 1_000_000
    # Joins on the kind need keys that are never null.
    kind = ["_unit", "_no_unit", "signature"]
    e = signed_errors(records).select(
        F.coalesce("systemd_unit", F.lit("")).alias("_unit"), F.col("systemd_unit").isNull().alias("_no_unit"), "signature",
        "host", "ts", F.unix_micros("ts").alias("_us"))
    own = F.floor(F.col("_us") / span)
    e = e.select("*", F.posexplode(F.array(own, own + 1)).alias("_copy", "_slice")).repartition(*kind, "_slice")
    following = F.lead("_us").over(Window.partitionBy(*kind, "_slice", "host").orderBy("_us"))
    e = e.withColumn("_end", F.least(following, F.col("_us") + span + 1))
    step = lambda at, hosts, error: F.struct(at.alias("_at"), F.lit(hosts).alias("_hosts"), error.alias("_error"))
    e = e.select(*kind, "_slice", "ts", F.inline(F.array(step(F.col("_us"), 1, F.col("_copy") == 0), step(F.col("_end"), -1, F.lit(False)))))
    # The default frame takes in all steps of the same moment.
    e = e.withColumn("spread", F.sum("_hosts").over(Window.partitionBy(*kind, "_slice").orderBy("_at")))
    wide = e.where(F.col("_error") & (F.col("spread") >= min_hosts)).select(*kind, "ts", "spread")
    runs = gap_sessions(wide, kind, "ts", window_s, F.date_trunc("hour", "ts")).groupBy(*kind, F.col("session_start").alias("start_ts")).agg(
        F.max("ts").alias("end_ts"), F.count("*").alias("errors"), F.max("spread").alias("peak_hosts"))
    return runs.select(F.when(~F.col("_no_unit"), F.col("_unit")).alias("systemd_unit"), "signature", "start_ts", "end_ts", "errors", "peak_hosts")


def unit_uptime(records: DataFrame) -> DataFrame:
    """Per host, boot and systemd unit: seconds observed and up, outages, and the share of time up.

    ``records`` are the service manager's.  A unit is observed from its first start or stop message to the
    boot's last record, and is up from each start message to its next message.  A stop right after
    a start is an outage.  The clock is the monotonic one.  Records without a boot id are left out.
    """
    r = records.where(F.col("boot_id").isNotNull())
    ends = r.groupBy("host", "boot_id").agg(F.max("monotonic_ts").alias("end"))
    text = F.col("message")
    up = text.startswith("Started ")
    down = text.startswith("Stopped ") | text.contains(": Failed with result ") | text.contains(": Deactivated successfully")
    m = _fields_variant(r.where(up | down)).select(
        "host", "boot_id", variant_string(F.col("_f"), "UNIT").alias("unit"), up.alias("up"), "monotonic_ts", "seqnum", "seqnum_id")
    order = Window.partitionBy("host", "boot_id", "unit").orderBy("monotonic_ts", "seqnum", "seqnum_id")
    m = m.where(F.col("unit").isNotNull()).withColumns({"next": F.lead("monotonic_ts").over(order), "next_up": F.lead("up").over(order)})
    units = m.groupBy("host", "boot_id", "unit").agg(
        F.min("monotonic_ts").alias("start"), F.sum(F.when(F.col("up"), F.col("next") - F.col("monotonic_ts"))).alias("closed"),
        F.max(F.when(F.col("up") & F.col("next").isNull(), F.col("monotonic_ts"))).alias("open"),
        F.count_if(F.col("up") & ~F.col("next_up")).alias("outages"))
    units = units.join(ends, ["host", "boot_id"])
    seconds = lambda us: us / F.lit(1e6)
    up_us = F.coalesce("closed", F.lit(0)) + F.coalesce(F.col("end") - F.col("open"), F.lit(0))
    observed = F.col("end") - F.col("start")
    return units.select("host", "boot_id", "unit", seconds(observed).alias("observed_s"), seconds(up_us).alias("up_s"), "outages",
                        F.try_divide(up_us, observed).alias("availability"))


def merged_times(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """host and ts of every record that is stored or landed, one per (seqnum_id, seqnum).

    A stored copy wins over a landed one: the earliest, or the first landed if none is stored.
    """
    order = ["landed_at", "file_path", "line_no"]
    landed = parsed.select("seqnum_id", "seqnum", F.lit(1).alias("origin"), *order, "ts", "host")
    kept = stored.select("seqnum_id", "seqnum", F.lit(0).alias("origin"), *[F.lit(None).cast(landed.schema[c].dataType).alias(c) for c in order], "ts", "host")
    first = F.min(F.struct("origin", *order, "ts", "host")).alias("first")
    return landed.unionByName(kept).groupBy("seqnum_id", "seqnum").agg(first).select("first.host", "first.ts")


def volume_forecast(times: DataFrame) -> DataFrame:
    """Records per host and hour beside the mean of the same hour on the host's earlier active dates.

    Every active date has all 24 hours, quiet ones with 0 records, and the day after the last one is
    the forecast, with records unknown.  Only hourly counts are shuffled, so a busy host is no hot key.
    """
    hourly = times.groupBy("host", F.to_date("ts").alias("date"), F.hour("ts").alias("hour")).agg(F.count("*").alias("n"))
    days = hourly.groupBy("host", "date").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("counts"))
    last = F.lead("date").over(Window.partitionBy("host").orderBy("date")).isNull()
    day = lambda date, counts: F.struct(date.alias("date"), counts.alias("counts"))
    here, after = day(F.col("date"), F.col("counts")), day(F.date_add("date", 1), F.lit(None).cast("map<int,bigint>"))
    days = days.select("host", F.when(last, F.array(here, after)).otherwise(F.array(here)).alias("days")).select("host", F.inline("days"))
    hours = days.select("host", "date", "counts", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    hours = hours.select("host", "date", "hour", F.when(F.col("counts").isNotNull(), F.coalesce(F.try_element_at("counts", F.col("hour")), F.lit(0))).alias("records"))
    earlier = Window.partitionBy("host", "hour").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("*", F.count("*").over(earlier).alias("earlier_days"), F.sum("records").over(earlier).alias("_sum"))
    expected = F.try_divide(F.col("_sum").cast("double"), "earlier_days")
    hours = hours.withColumn("expected", expected)
    return hours.select("host", "date", "hour", "records", "earlier_days", "expected", F.try_divide("records", "expected").alias("ratio"))
