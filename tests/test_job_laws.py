"""Repeatability and safety rules of the writing jobs, on whole sf0.01 tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from hostlake import jobs
from hostlake.operators import journal as J
from hostlake.operators.routing import InvalidProfile
from hostlake.plans import incremental as I
from hostlake.plans import ingest as G
from hostlake.plans.cursors import read_cursor_table, write_cursor_table
from hostlake.sources import read_journal_files


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_incremental_ingest_second_run_appends_nothing(spark, folder, tmp_path):
    raw, stored, saves = jobs.lines(spark, folder), jobs.stored_journal(spark, folder), jobs.saves(spark, folder)
    lake, cursors = str(tmp_path / "lake"), str(tmp_path / "cursors")
    first = I.journal_incremental_ingest(raw, stored, saves, lake, cursors)
    n = first.count()
    assert n > 0
    table = {r.seqnum_id: r.last_seqnum for r in read_cursor_table(spark, cursors).collect()}
    appended = first.groupBy("seqnum_id").agg(F.max("seqnum").alias("m")).collect()
    assert all(table[r.seqnum_id] >= r.m for r in appended)
    second = I.journal_incremental_ingest(raw, stored, saves, lake, cursors)
    assert second.count() == 0
    # A run that appended but never wrote its cursors: the next run must not append again.
    third = I.journal_incremental_ingest(raw, stored, saves, lake, str(tmp_path / "cursors-lost"))
    assert third.count() == 0


def test_incremental_ingest_completes_a_half_visible_append(spark, folder, tmp_path):
    raw, stored, saves = jobs.lines(spark, folder), jobs.stored_journal(spark, folder), jobs.saves(spark, folder)
    whole = I.journal_incremental_ingest(raw, stored, saves, str(tmp_path / "whole"), str(tmp_path / "c1"))
    due = {(r.file_path, r.line_no) for r in whole.select("file_path", "line_no").collect()}
    # Only the newest day of an append became visible before the run died, and no cursor was written.
    day = max(p.name for p in (tmp_path / "whole/source=journal").glob("date=*"))
    shutil.copytree(tmp_path / "whole/source=journal" / day, tmp_path / "half/source=journal" / day)
    visible = {(r.file_path, r.line_no) for r in spark.read.parquet(str(tmp_path / "half/source=journal")).collect()}
    assert visible and visible < due
    rest = I.journal_incremental_ingest(raw, stored, saves, str(tmp_path / "half"), str(tmp_path / "c2"))
    repaired = [(r.file_path, r.line_no) for r in rest.select("file_path", "line_no").collect()]
    assert len(repaired) == len(set(repaired)) and set(repaired) == due - visible


def test_lake_merge_is_idempotent(spark, folder, tmp_path):
    landed = J.dedup_landed_journal(jobs.lines(spark, folder))
    stored = jobs.stored_journal(spark, folder)
    root = str(tmp_path / "merge")
    once = sorted(map(tuple, I.journal_lake_merge(landed, stored, root).collect()))
    twice = sorted(map(tuple, I.journal_lake_merge(landed, stored, root).collect()))
    assert once == twice
    keys = stored.select("seqnum_id", "seqnum").distinct().count()
    assert sum(1 for r in once if r[3] == "lake") == keys


def test_agent_ingest_refuses_invalid_profiles(spark, folder, tmp_path):
    raw, snaps, routes = jobs.lines(spark, folder), jobs.snapshots(spark, folder), jobs.routes(spark, folder)
    for profile in ["zero_rows", "twice", "negative_age", "no_such_profile"]:
        out = tmp_path / profile
        with pytest.raises(InvalidProfile):
            G.agent_ingest(spark, raw, snaps, routes, str(out), profile)
        assert not out.exists()
    report = {r.source: (r.written, r.rejected) for r in
              G.agent_ingest(spark, raw, snaps, routes, str(tmp_path / "ok"), "journal_only").collect()}
    assert set(report) == {"journal"}
    assert report["journal"][0] == jobs.parse_journal(spark, folder).count()


def test_cursor_table_versions(spark, tmp_path):
    root = str(tmp_path / "cursors")
    assert read_cursor_table(spark, root) is None
    write_cursor_table(spark.createDataFrame([("a", 1)], "seqnum_id string, last_seqnum bigint"), root)
    write_cursor_table(spark.createDataFrame([("a", 2)], "seqnum_id string, last_seqnum bigint"), root)
    os.makedirs(os.path.join(root, "version=999999999999999-torn"))
    assert [r.last_seqnum for r in read_cursor_table(spark, root).collect()] == [2]


def test_read_journal_files_keeps_positions(spark, tmp_path):
    host_dir = tmp_path / "landing" / "journal" / "web-1.example"
    host_dir.mkdir(parents=True)
    # Made-up export lines for the test, including a blank and a broken one.
    (host_dir / "a.jsonl").write_text('{"x":"1"}\n\n{broken\n{"y":"2"}\n')
    (host_dir / "b.jsonl").write_text('{"z":"3"}')
    df = read_journal_files(spark, str(tmp_path / "landing"))
    got = sorted((os.path.basename(r.file_path), r.line_no, r.host, r.line) for r in df.collect())
    assert got == [("a.jsonl", 1, "web-1.example", '{"x":"1"}'), ("a.jsonl", 2, "web-1.example", ""),
                   ("a.jsonl", 3, "web-1.example", "{broken"), ("a.jsonl", 4, "web-1.example", '{"y":"2"}'),
                   ("b.jsonl", 1, "web-1.example", '{"z":"3"}')]
