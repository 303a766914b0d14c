"""Incremental journal ingest: resume after cursors, merge by key, daily rounds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hostlake import fs
from hostlake.operators import journal as J
from hostlake.operators.lake import FILE_ROWS, write_lake
from hostlake.plans.cursors import read_cursor_table, write_cursor_table
from hostlake.schemas import JOURNAL_COLUMNS, JOURNAL_WRITTEN
from hostlake.sources.lake import read_lake

# Appended rows carry the id of the run that wrote them, so a run can return exactly its own rows.
APPENDED = StructType(list(JOURNAL_WRITTEN.fields) + [StructField("run_id", StringType(), True)])


def positions(saves: DataFrame, stored: DataFrame, cursor_table: DataFrame | None = None) -> DataFrame:
    """Per seqnum_id the resume position: the highest of saved cursors, the stored lake and a cursor table."""
    parts = [J.resume_positions(saves), J.latest_cursors(stored).select("seqnum_id", F.col("last_seqnum").alias("position"))]
    if cursor_table is not None:
        parts.append(cursor_table.select("seqnum_id", F.col("last_seqnum").alias("position")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("seqnum_id").agg(F.max("position").alias("position"))


def journal_incremental_ingest(raw: DataFrame, stored: DataFrame, saves: DataFrame, lake_root: str,
                               cursor_root: str, max_rows: int = FILE_ROWS) -> DataFrame:
    """Append accepted landed records above each journal's position to the lake, then advance the cursors.

    ``stored`` is the existing lake's stored rows.  Positions come from it, the
    saved cursors and the cursor table under ``cursor_root``, which is rewritten
    only after the append commits.  Lines above a position that an earlier run
    already put into ``lake_root`` are told by file and line number, so a run
    that died with only some of its files visible is completed by the next one,
    without a gap and without repeating a row.  Returns the rows appended by
    this run, read back.
    """
    spark = raw.sparkSession
    have = read_cursor_table(spark, cursor_root)
    pos = positions(saves, stored.select("seqnum_id", "seqnum", "cursor"), have)
    parsed = J.parse_journal(raw, keep=["file_path", "line_no", "host"])
    j = parsed.join(pos, on="seqnum_id", how="left")
    new = j.where(F.col("position").isNull() | (F.col("seqnum") > F.col("position"))).drop("position")
    if fs.exists(spark, f"{lake_root.rstrip('/')}/source=journal"):
        earlier = read_lake(spark, lake_root, "journal", schema=APPENDED).select("file_path", "line_no")
        new = new.join(earlier, on=["file_path", "line_no"], how="left_anti")
    run = F.lit(uuid.uuid4().hex)
    write_lake(new.withColumn("run_id", run), lake_root, "journal", max_rows, schema=APPENDED)
    appended_all = read_lake(spark, lake_root, "journal", schema=APPENDED)
    appended = appended_all.where(F.col("run_id") == run).drop("run_id")
    everything = stored.select("seqnum_id", "seqnum", "cursor").unionByName(appended_all.select("seqnum_id", "seqnum", "cursor"))
    latest = J.latest_cursors(everything)
    if have is not None:
        latest = latest.unionByName(have.select(*latest.columns)).groupBy("seqnum_id").agg(
            J.highest_with_cursor(F.col("last_seqnum"), F.col("cursor")).alias("_t"), F.max("rows").alias("rows")
        ).select("seqnum_id", F.bitwise_not("_t.k").alias("last_seqnum"), F.col("_t.cursor").alias("cursor"), "rows")
    write_cursor_table(latest, cursor_root)
    return appended


def journal_lake_merge(landed: DataFrame, stored: DataFrame, lake_root: str, max_rows: int = FILE_ROWS) -> DataFrame:
    """Insert landed records whose (seqnum_id, seqnum) is not stored yet; stored rows are never rewritten.

    ``landed`` is first-landed records (``dedup_landed_journal``).  Earlier
    inserts into ``lake_root`` count as stored, so rerunning changes nothing.
    Returns one row per key of the merged table with its origin.
    """
    spark = landed.sparkSession
    base = stored.select("seqnum_id", "seqnum", "ts", "file_name")
    if fs.exists(spark, f"{lake_root.rstrip('/')}/source=journal"):
        prior = read_lake(spark, lake_root, "journal").select(
            "seqnum_id", "seqnum", "ts", F.lit("~inserted").alias("file_name")
        )
        existing = base.unionByName(prior)
    else:
        existing = base
    keys = existing.select("seqnum_id", "seqnum").distinct()
    new = landed.join(keys, on=["seqnum_id", "seqnum"], how="left_anti")
    write_lake(new.select("file_path", "line_no", "host", *JOURNAL_COLUMNS), lake_root, "journal", max_rows)
    inserted = read_lake(spark, lake_root, "journal").select("seqnum_id", "seqnum", "ts", F.lit("~inserted").alias("file_name"))
    merged = base.unionByName(inserted)
    first = merged.groupBy("seqnum_id", "seqnum").agg(F.min(F.struct("file_name", "ts")).alias("_f"))
    origin = F.when(F.col("_f.file_name") == "~inserted", F.lit("landing")).otherwise(F.lit("lake"))
    return first.select("seqnum_id", "seqnum", F.col("_f.ts").alias("ts"), origin.alias("origin"))


def cursor_table_upsert(landed: DataFrame, saves: DataFrame) -> DataFrame:
    """Merge landed positions into saved ones: per seqnum_id the higher position, with its cursor and origin.

    Saved side: highest saved seqnum, its cursor text from the latest save on a
    tie.  Landed side: highest accepted seqnum, smallest cursor on a tie.  A
    tie between the sides goes to the landed one.
    """
    saved = J.saved_positions(saves)
    s = saved.groupBy(F.col("cursor_sid").alias("seqnum_id")).agg(
        F.max(F.struct(F.col("cursor_seq").alias("seq"), F.col("saved_at").alias("at"), F.col("cursor").alias("cursor"))).alias("_s")
    ).select("seqnum_id", F.col("_s.seq").alias("s_seq"), F.col("_s.cursor").alias("s_cursor"))
    lc = J.latest_cursors(landed.select("seqnum_id", "seqnum", "cursor"))
    l = lc.select("seqnum_id", F.col("last_seqnum").alias("l_seq"), F.col("cursor").alias("l_cursor"))
    j = s.join(l, on="seqnum_id", how="full")
    landed_wins = F.col("s_seq").isNull() | (F.col("l_seq").isNotNull() & (F.col("l_seq") >= F.col("s_seq")))
    return j.select(
        "seqnum_id",
        F.when(landed_wins, F.col("l_seq")).otherwise(F.col("s_seq")).alias("last_seqnum"),
        F.when(landed_wins, F.col("l_cursor")).otherwise(F.col("s_cursor")).alias("cursor"),
        F.when(landed_wins, F.lit("landed")).otherwise(F.lit("saved")).alias("origin"),
    )


def incremental_rounds(journal: DataFrame) -> DataFrame:
    """Replay ingest as daily rounds (UTC date of landed_at) and return the kept lines with their round.

    A line is kept when its seqnum is above every seqnum of its journal kept in
    earlier rounds.  Lines an earlier round did not keep were at or below that
    round's position, so the threshold equals the highest seqnum of *all*
    earlier rounds: a running maximum over a small (journal, round) table, with
    no round-by-round loop.
    """
    j = journal.withColumn("round", F.to_date("landed_at"))
    per = j.groupBy("seqnum_id", "round").agg(F.max("seqnum").alias("_m"))
    w = Window.partitionBy("seqnum_id").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("seqnum_id", "round", F.max("_m").over(w).alias("_before"))
    k = j.join(per, on=["seqnum_id", "round"], how="left")
    kept = k.where(F.col("_before").isNull() | (F.col("seqnum") > F.col("_before")))
    return kept.select("file_path", "line_no", "round", "seqnum_id", "seqnum")
