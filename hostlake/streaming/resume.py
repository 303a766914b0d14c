"""Resuming after saved cursors on a stream, with positions that are saved while it runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostlake.operators import journal as J

COLUMNS = ["file_path", "line_no", "host", "seqnum_id", "seqnum", "cursor", "ts", "position"]


def position_steps(saves: DataFrame) -> DataFrame:
    """``seqnum_id, since, until, position``: the highest position saved so far, from one save to the next that raises it."""
    saved = J.saved_positions(saves).select(F.col("cursor_sid").alias("seqnum_id"), F.col("cursor_seq").alias("position"), F.col("saved_at").alias("since"))
    saved = saved.groupBy("seqnum_id", "since").agg(F.max("position").alias("position"))
    order = Window.partitionBy("seqnum_id").orderBy("since")
    highest = F.max("position").over(order.rowsBetween(Window.unboundedPreceding, -1))
    raised = saved.withColumn("_before", highest).where(F.col("_before").isNull() | (F.col("position") > F.col("_before")))
    return raised.select("seqnum_id", "since", F.lead("since").over(order).alias("until"), "position")


def after_positions(journal: DataFrame, saves: DataFrame) -> DataFrame:
    """Records above the position that was saved for their journal when they landed, with that ``position``.

    Journals without a position by then keep every record.
    """
    steps = position_steps(saves)
    # The latest position is one row per journal.  Earlier ones are looked up by day, so a line meets few of them.
    latest = steps.where(F.col("until").isNull()).select("seqnum_id", F.col("since").alias("_since"), F.col("position").alias("_latest"))
    days = F.explode(F.sequence(F.to_date("since"), F.to_date("until")))
    earlier = steps.where(F.col("until").isNotNull()).select(
        F.col("seqnum_id").alias("_id"), days.alias("_day"), F.col("since").alias("_from"), F.col("until").alias("_until"), F.col("position").alias("_earlier"))
    landed = F.col("landed_at")
    found = journal.join(latest, "seqnum_id", "left").join(earlier, (
        (F.col("seqnum_id") == F.col("_id")) & (F.to_date(landed) == F.col("_day")) & (landed >= F.col("_from")) & (landed < F.col("_until"))), "left")
    position = F.when(landed >= F.col("_since"), F.col("_latest")).otherwise(F.col("_earlier"))
    found = found.select(*journal.columns, position.alias("position"))
    return found.where(F.col("position").isNull() | (F.col("seqnum") > F.col("position")))


def start_resuming(raw: DataFrame, saves: Callable[[SparkSession], DataFrame], path: str, checkpoint: str,
                   available_now: bool = False, trigger: str = "60 seconds") -> StreamingQuery:
    """Write the landing records that their journal's position does not cover yet under ``path``.

    ``saves`` reads the cursor saves; it is called anew for every micro-batch, so a cursor saved
    meanwhile takes effect in the next one.  A repeated batch replaces its own folder.
    """
    parsed = J.parse_journal(raw, keep=["file_path", "line_no", "host", "landed_at"])
    parsed = parsed.select("landed_at", *[c for c in COLUMNS if c != "position"])

    def write(batch: DataFrame, number: int) -> None:
        kept = after_positions(batch, saves(batch.sparkSession)).select(*COLUMNS)
        kept.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={number}")

    w = parsed.writeStream.queryName("journal_resume").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.foreachBatch(write).start()
