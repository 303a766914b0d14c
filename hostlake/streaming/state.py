"""Stateful streaming aggregates with exactly-once results.

Aggregates run in update mode; each micro-batch's changed rows are written by
``foreachBatch`` to a folder of their own, ``batch=<id>``, overwriting it when a
batch is replayed after a failure.  The current result is, per key, the row
of the highest batch.  State lives in the checkpoint, so a restart resumes
without re-emitting or losing keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlake import fs
from hostlake.operators import cpu as C
from hostlake.operators import journal as J
from hostlake.operators.journal_reports import is_error


def write_changelog(updates: DataFrame, path: str, checkpoint: str, name: str, available_now: bool = True,
                    trigger: str = "60 seconds", keys: list[str] | None = None, snapshot_every: int = 100) -> StreamingQuery:
    """Run an update-mode aggregate, writing each batch's changed rows under ``path/batch=<id>``.

    With ``keys``, every ``snapshot_every`` batches the result so far is also written whole, to
    ``path/before=<id>``, so a reader needs only the newest snapshot and the batches since.  Older
    folders are no longer read and may expire.
    """
    root = path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # All earlier batches are committed, so a repeated batch writes the same snapshot again.
        if keys and batch_id and batch_id % snapshot_every == 0:
            so_far = read_changelog(batch.sparkSession, root, keys, before=batch_id)
            so_far.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/before={batch_id}")
        batch.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/batch={batch_id}")

    w = updates.writeStream.outputMode("update").queryName(name).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.foreachBatch(write_batch).start()


def read_changelog(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Current result of a changelog, or that before a batch: per key, the row written last.

    Reads the newest complete snapshot and the batches since.
    """
    root = path.rstrip("/")
    numbers = lambda kind: [int(n.removeprefix(kind)) for n in fs.names(spark, root) if n.startswith(kind)]
    whole = [n for n in numbers("before=") if (before is None or n < before) and fs.exists(spark, f"{root}/before={n}/_SUCCESS")]
    start = max(whole, default=0)
    since = [f"{root}/batch={n}" for n in numbers("batch=") if n >= start and (before is None or n < before)]
    parts = [spark.read.option("basePath", root).parquet(*since)] if since or not whole else []
    if whole:
        parts.append(spark.read.parquet(f"{root}/before={start}").withColumn("batch", F.lit(-1)))
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def dedup_updates(raw: DataFrame) -> DataFrame:
    """Per (seqnum_id, seqnum): cursor, ts and host of the first landed copy, however late it arrives.

    The kept copy carries the time of the micro-batch that brought it, which is the same
    when the batch is repeated.  A key is written only by that batch: replayed lines, before
    or after a restart, write nothing.
    """
    parsed = J.parse_journal(raw, keep=["file_path", "line_no", "host", "landed_at"]).withColumn("_batch_time", F.current_timestamp())
    first = F.min(F.struct("landed_at", "file_path", "line_no", "cursor", "ts", "host", "_batch_time"))
    agg = parsed.groupBy("seqnum_id", "seqnum").agg(first.alias("_f")).where(F.col("_f._batch_time") == F.current_timestamp())
    return agg.select("seqnum_id", "seqnum", "_f.cursor", "_f.ts", "_f.host")


def dedup_within_watermark(raw: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Append-mode de-duplication whose state is bounded by an event-time watermark on ts.

    Records whose ts is older than the watermark are dropped even when they
    are new; that bound is the price of bounded state.
    """
    parsed = J.parse_journal(raw, keep=["host"])
    w = parsed.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seqnum_id", "seqnum"])
    return w.select("seqnum_id", "seqnum", "cursor", "ts", "host")


def unit_error_window_updates(raw: DataFrame, minutes: int = 5) -> DataFrame:
    """Records and errors per systemd unit and aligned event-time window, records counted once per key."""
    parsed = J.parse_journal(raw, keep=[]).select("seqnum_id", "seqnum", "ts", "systemd_unit", "priority")
    once = parsed.dropDuplicates(["seqnum_id", "seqnum"])
    agg = once.groupBy(F.window("ts", f"{minutes} minutes").alias("w"), "systemd_unit").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_error(F.col("priority"))).alias("errors")
    )
    return agg.select(F.col("w.start").alias("window_start"), "systemd_unit", "records", "errors")


def snapshot_window_updates(snaps: DataFrame, seconds: int = 60) -> DataFrame:
    """Accepted and rejected snapshot deliveries per host and aligned minute of ts."""
    c = C.classify_snapshots(snaps).select("host", "ts", "reason")
    agg = c.groupBy("host", F.window("ts", f"{seconds} seconds").alias("w")).agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    return agg.select("host", F.col("w.start").alias("window_start"), "accepted", "rejected")


def failure_count_updates(raw: DataFrame) -> DataFrame:
    """Per-host parse failure counts; totals per micro-batch are published as observed metrics."""
    c = J.classify(raw, J.GATE_KEYS).where(~F.col("blank"))
    reason = F.col("reason")
    c = c.observe(
        "journal_parse",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason.isNotNull() & (reason != "malformed_json")).alias("gate_failures"),
        F.count_if(reason == "malformed_json").alias("malformed"),
    )
    agg = c.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason.isNotNull() & (reason != "malformed_json")).alias("gate_failures"),
        F.count_if(reason == "malformed_json").alias("malformed"),
    )
    return agg.withColumn("warnings", F.floor(F.col("gate_failures") / 100).cast("bigint"))


def latest_cursor_updates(raw: DataFrame) -> DataFrame:
    """Per journal the highest landed seqnum and its cursor; a late, older record never moves it back."""
    parsed = J.parse_journal(raw, keep=[])
    agg = parsed.groupBy("seqnum_id").agg(J.highest_with_cursor(F.col("seqnum"), F.col("cursor")).alias("_t"))
    return agg.select("seqnum_id", F.bitwise_not("_t.k").alias("last_seqnum"), F.col("_t.cursor").alias("cursor"))


def streak_updates(snaps: DataFrame) -> DataFrame:
    """Failure runs per boot and UTC day, for every day that a micro-batch touches.

    A day's samples are its state, so late, repeated and unordered deliveries
    correct what was reported before.  ``runs`` has first_ts, last_ts, failures, and whether the
    run holds the day's first and last sample (``opens``, ``closes``); ``join_streaks`` puts
    days together.  A day without failures has no runs.
    """
    c = C.classify_snapshots(snaps).select("host", "boot_id", "ts", F.col("reason").isNotNull().alias("failed"))
    days = c.groupBy("host", "boot_id", F.to_date("ts").alias("day")).agg(F.collect_set(F.struct("ts", "failed")).alias("samples"))
    # Both outcomes of one sample sort next to each other, the failure last: it is the one that counts.
    placed = F.sort_array("samples")
    samples = F.filter(placed, lambda s, i: F.coalesce(F.get(placed, i + 1)["ts"] != s["ts"], F.lit(True)))
    staged = days.select("host", "boot_id", "day", F.explode(F.array(samples)).alias("samples"))
    run = lambda s, n, opens: F.struct(
        s["first_ts"].alias("first_ts"), s["last_ts"].alias("last_ts"), n.alias("failures"), opens.alias("opens"))
    none = F.array().cast("array<struct<first_ts: timestamp, last_ts: timestamp, failures: bigint, opens: boolean>>")

    def add(acc, s):
        last = F.get(acc["runs"], F.size(acc["runs"]) - 1)
        new = F.struct(s["ts"].alias("first_ts"), s["ts"].alias("last_ts"))
        longer = F.struct(last["first_ts"].alias("first_ts"), s["ts"].alias("last_ts"))
        one = F.lit(1).cast("bigint")
        grown = F.concat(F.slice(acc["runs"], 1, F.size(acc["runs"]) - 1), F.array(run(longer, last["failures"] + 1, last["opens"])))
        begun = F.concat(acc["runs"], F.array(run(new, one, acc["first"])))
        runs = F.when(~s["failed"], acc["runs"]).when(acc["failing"], grown).otherwise(begun)
        return F.struct(runs.alias("runs"), s["failed"].alias("failing"), F.lit(False).alias("first"))

    start = F.struct(none.alias("runs"), F.lit(False).alias("failing"), F.lit(True).alias("first"))
    runs = F.aggregate("samples", start, add)
    return staged.select("host", "boot_id", "day", runs.alias("_r")).select(
        "host", "boot_id", "day", F.col("_r.runs").alias("runs"), F.col("_r.failing").alias("closes"))


def join_streaks(days: DataFrame, limit: int = 5) -> DataFrame:
    """Failure runs per boot from the runs of its days: a run that closes a day goes on in one that opens the next."""
    runs = days.select("host", "boot_id", "day", "closes", F.size("runs").alias("n"), F.posexplode_outer("runs").alias("at", "run"))
    runs = runs.select("host", "boot_id", "day", "at", "run.*", (F.col("closes") & (F.col("at") == F.col("n") - 1)).alias("closes"))
    w = Window.partitionBy("host", "boot_id").orderBy("day", "at")
    goes_on = F.col("opens") & F.lag("closes").over(w)
    runs = runs.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = runs.withColumn("_run", F.sum("_new").over(w)).where(F.col("failures").isNotNull())
    out = runs.groupBy("host", "boot_id", "_run").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("failures").alias("failures"))
    return out.select("host", "boot_id", "first_ts", "last_ts", "failures", (F.col("failures") > limit).alias("tripped"))
