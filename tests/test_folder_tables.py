"""Streams over tables that are folders of several files give the same rows as batch jobs over them."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hostlake import jobs
from hostlake.operators import cpu as C
from hostlake.schemas import CURSOR_SAVES, STAT_SNAPSHOTS
from tests.test_live_streams import START, land, rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables of several files each, with copies, a broken line and failed samples."""
    root = tmp_path_factory.mktemp("tables")
    for hour, numbers in enumerate([range(1, 40), range(30, 60), [5, 70]]):
        land(spark, root / "journal_lines.parquet", f"{hour}.jsonl", numbers, hour)
    broken = [("3.jsonl", 1, "h2", START, "{broken")]
    spark.createDataFrame(broken, jobs.lines(spark, str(root)).schema).write.mode("append").parquet(f"{root}/journal_lines.parquet")
    for part in range(3):
        samples = [("h1", "b1", START + timedelta(seconds=20 * i), "cpu  1 2 3 4 5 6 7 8\n" if i % 9 == 0 else None, START) for i in range(part, 40, 3)]
        spark.createDataFrame(samples, STAT_SNAPSHOTS).coalesce(1).write.mode("append").parquet(f"{root}/stat_snapshots.parquet")
    saves = [("s=j1;i=10", "h1", START + timedelta(minutes=30))]
    names = "cursor string, host string, saved_at timestamp"
    spark.createDataFrame(saves, names).select(*CURSOR_SAVES.fieldNames()).write.parquet(f"{root}/cursor_saves.parquet")
    return str(root)


def test_first_copies(spark, folder):
    batch = jobs.dedup_landed_journal(spark, folder).select("seqnum_id", "seqnum", "cursor", "ts", "host")
    assert batch.count() == 60
    assert rows(jobs.dedup_journal_stream(spark, folder)) == rows(batch)


def test_ingest(spark, folder):
    assert jobs.journal_ingest_stream(spark, folder).count() == 71
    assert rows(jobs.journal_ingest_stream(spark, folder)) == rows(jobs.journal_ingest(spark, folder))
    assert jobs.cpu_ingest_stream(spark, folder).count() == 5


def test_failure_counts(spark, folder):
    assert rows(jobs.failure_counts_stream(spark, folder)) == rows(jobs.parse_failure_counts(spark, folder)) == [("h1", 71, 71, 0, 0, 0), ("h2", 1, 0, 0, 1, 0)]


def test_latest_cursors(spark, folder):
    assert rows(jobs.latest_cursors_stream(spark, folder)) == [("j1", 70, "s=j1;i=46")]


def test_resuming(spark, folder):
    got = jobs.resume_after_cursor_stream(spark, folder).select("file_path", "seqnum", "position")
    # The position 16 was saved after the first file had landed.
    expected = [("0.jsonl", n, None) for n in range(1, 40)] + [("1.jsonl", n, 16) for n in range(30, 60)] + [("2.jsonl", 70, 16)]
    assert rows(got) == sorted(expected, key=repr)


def test_failure_streaks(spark, folder):
    batch = rows(jobs.sample_failure_streaks(spark, folder))
    assert len(batch) == 5
    assert rows(jobs.sample_failure_streaks_stream(spark, folder)) == batch


def test_snapshot_windows(spark, folder):
    ok = F.col("reason").isNull()
    minutes = C.classify_snapshots(jobs.snapshots(spark, folder)).groupBy("host", F.date_trunc("minute", "ts").alias("window_start"))
    batch = rows(minutes.agg(F.count_if(ok), F.count_if(~ok)))
    assert len(batch) == 14
    assert rows(jobs.snapshot_windows_stream(spark, folder)) == batch


def test_unit_windows(spark, folder):
    got = jobs.unit_error_windows_stream(spark, folder).collect()
    assert [(r.window_start.timestamp(), r.systemd_unit, r.records, r.errors) for r in got] == [(START.timestamp(), None, 60, 0)]
