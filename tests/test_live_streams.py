"""Streams that keep running: raw text, saved cursors, several sources, restarts and late deliveries."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hostlake import jobs
from hostlake.operators import cpu as C
from hostlake.operators import journal as J
from hostlake.operators.routing import InvalidProfile
from hostlake.plans.cursors import read_cursor_table
from hostlake.schemas import JOURNAL_COLUMNS, JOURNAL_LINES, STAT_SNAPSHOTS
from hostlake.sources import read_journal_text
from hostlake.streaming import agent, ingest, resume, state

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def record(n, journal="j1", pad=""):
    """A made-up exported record of a journal."""
    us = int(START.timestamp() * 1e6) + n * 1_000_000
    return (f'{{"__CURSOR":"s={journal};i={n:x}","__REALTIME_TIMESTAMP":"{us}","__MONOTONIC_TIMESTAMP":"{n}",'
            f'"__SEQNUM":"{n}","__SEQNUM_ID":"{journal}","MESSAGE":"m{n}{pad}"}}')


def land(spark, folder, name, numbers, hour=0, journal="j1"):
    """Landed lines of one file, written as a table file of its own."""
    at = START + timedelta(hours=hour)
    lines = [(name, i, "h1", at, record(n, journal)) for i, n in enumerate(numbers, 1)]
    spark.createDataFrame(lines, JOURNAL_LINES).coalesce(1).write.mode("append").parquet(str(folder))


def text_file(root, host, name, lines):
    os.makedirs(f"{root}/{host}", exist_ok=True)
    with open(f"{root}/{host}/{name}", "w", newline="") as out:
        out.write("\n".join(lines))


# Raw text

def test_one_large_text_file_is_read_by_several_tasks(spark, tmp_path):
    text_file(tmp_path, "big host+1", "a b.jsonl", [record(n, pad="x\\r" * 200) for n in range(3000)] + ["\r", "broken\r"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        lines = read_journal_text(spark, str(tmp_path))
        parts = lines.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(parts) > 3 and sum(r["count"] for r in parts) == 3002
    assert lines.select("host").distinct().collect() == [("big host+1",)]
    assert J.parse_journal(lines).count() == 3000
    assert [r.line for r in J.journal_rejects(lines).collect()] == ["broken\r"]


def test_text_stream_picks_up_new_files_and_resumes(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    text_file(landing, "h1", "1.jsonl", [record(1), record(2), "oops", ""])
    stream = ingest.start_ingest(spark, "journal", landing, out, ck, trigger="200 milliseconds", text=True)
    try:
        stream.drain()
        assert [r.seqnum for r in ingest.read_ingested(spark, stream).orderBy("seqnum").collect()] == [1, 2]
        text_file(landing, "h2", "1.jsonl", [record(5, "j2"), record(5, "j2")])
        stream.drain()
    finally:
        stream.stop()
    text_file(landing, "h1", "2.jsonl", [record(3)])
    stream = ingest.run_to_completion(spark, "journal", landing, out, ck, text=True)
    got = ingest.read_ingested(spark, stream).select("host", "seqnum_id", "seqnum")
    assert rows(got) == [("h1", "j1", 1), ("h1", "j1", 2), ("h1", "j1", 3), ("h2", "j2", 5), ("h2", "j2", 5)]
    assert [(r.host, r.reason, r.line) for r in spark.read.parquet(stream.rejects).collect()] == [("h1", "malformed_json", "oops")]
    assert rows(read_cursor_table(spark, stream.cursors)) == [("j1", 3, "s=j1;i=3"), ("j2", 5, "s=j2;i=5")]


# Cursors

def test_kill_between_rows_and_cursors_leaves_no_gap(spark, tmp_path, monkeypatch):
    """The first run stores rows and dies before their cursors; the next run saves them once and repeats no row."""
    landing, out, ck = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, landing, "f1", range(1, 9))
    save = ingest.advance_cursor_table

    def killed(*_):
        raise OSError("killed")

    monkeypatch.setattr(ingest, "advance_cursor_table", killed)
    with pytest.raises(Exception, match="killed"):
        ingest.run_to_completion(spark, "journal", str(landing), out, ck)
    monkeypatch.setattr(ingest, "advance_cursor_table", save)
    stored = spark.read.parquet(f"{out}/lake/source=journal")
    assert stored.count() == 8 and read_cursor_table(spark, f"{out}/cursors/source=journal") is None
    stream = ingest.run_to_completion(spark, "journal", str(landing), out, ck)
    assert ingest.read_ingested(spark, stream).count() == 8
    assert rows(read_cursor_table(spark, stream.cursors)) == [("j1", 8, "s=j1;i=8")]
    # Older records that land late never move a position back.
    land(spark, landing, "f0", [3, 4])
    stream = ingest.run_to_completion(spark, "journal", str(landing), out, ck)
    assert ingest.read_ingested(spark, stream).count() == 10
    assert rows(read_cursor_table(spark, stream.cursors)) == [("j1", 8, "s=j1;i=8")]


def test_an_hour_gets_few_files(spark, tmp_path):
    land(spark, tmp_path / "landing", "f", range(600))
    stream = ingest.run_to_completion(spark, "journal", str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck"), spread=16)
    files = ingest.read_ingested(spark, stream).select(F.input_file_name()).distinct().count()
    assert files <= ingest.WRITERS_PER_HOUR


# Both sources

ROUTES = [("ok", "journal", 3, 500), ("ok", "cpu", 1000, 300), ("ok", "other", 5, 5), ("bad", "journal", 0, 5)]


@pytest.fixture
def sources(spark, tmp_path):
    land(spark, tmp_path / "journal", "f", range(10))
    snaps = [("h", "b", START + timedelta(minutes=i), "cpu 1 2 3 4 5 6 7 8\ncpu0 1 2 3 4 5 6 7 8" if i else None, START) for i in range(4)]
    spark.createDataFrame(snaps, STAT_SNAPSHOTS).write.parquet(str(tmp_path / "cpu"))
    routes = spark.createDataFrame(ROUTES, "profile string, source string, max_rows bigint, max_age_ms bigint")
    return {s: {"landing": str(tmp_path / s)} for s in ("journal", "cpu")}, routes, str(tmp_path / "out")


def test_agent_restarts_without_repeats(spark, sources, tmp_path):
    landings, routes, out = sources
    expected = [("cpu", 1000, 300, 6, 1, 0), ("journal", 3, 500, 10, 0, 1), ("other", 5, 5, 0, 0, 0)]
    for more in (0, 2):
        if more:
            land(spark, tmp_path / "journal", "g", [20, 21])
        streams = agent.start_agent(spark, landings, routes, out, "ok", available_now=True)
        agent.supervise(streams)
        expected[1] = ("journal", 3, 500, 10 + more, 0, 1)
        assert rows(agent.agent_report(spark, routes, streams, "ok")) == expected
    largest = ingest.read_ingested(spark, streams["journal"]).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest <= 3


def test_one_source_fails_and_the_other_goes_on(spark, sources, tmp_path):
    landings, routes, out = sources
    with open(tmp_path / "cpu" / "broken.parquet", "w") as broken:
        broken.write("made up for the test: no Parquet file")
    streams = agent.start_agent(spark, landings, routes, out, "ok", available_now=True)
    with pytest.raises(agent.SourcesFailed) as failed:
        agent.supervise(streams)
    assert list(failed.value.failures) == ["cpu"]
    assert ingest.read_ingested(spark, streams["journal"]).count() == 10
    assert rows(read_cursor_table(spark, streams["journal"].cursors)) == [("j1", 9, "s=j1;i=9")]


def test_invalid_profiles_start_nothing(spark, sources):
    landings, routes, out = sources
    for profile in ("bad", "unknown"):
        with pytest.raises(InvalidProfile):
            agent.start_agent(spark, landings, routes, out, profile)
    assert not os.path.exists(out)


def test_batch_ingest_goes_on_where_it_failed(spark, sources, monkeypatch):
    """The second source fails at first; the next call keeps the first source's rows as they are."""
    landings, routes, out = sources
    lines, snaps = jobs.S.read_journal(spark, landings["journal"]["landing"]), jobs.S.read_cpu_snapshots(spark, landings["cpu"]["landing"])
    calls, ingest_journal, ingest_cpu = [], jobs.G.journal_ingest, jobs.G.cpu_ingest

    def once(*args):
        calls.append(args)
        return ingest_journal(*args)

    def failing(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(jobs.G, "journal_ingest", once)
    monkeypatch.setattr(jobs.G, "cpu_ingest", failing)
    routes = routes.orderBy(F.desc("source"))
    with pytest.raises(OSError):
        jobs.G.agent_ingest(spark, lines, snaps, routes, out, "ok")
    monkeypatch.setattr(jobs.G, "cpu_ingest", ingest_cpu)
    assert rows(jobs.G.agent_ingest(spark, lines, snaps, routes, out, "ok")) == [("cpu", 6, 1), ("journal", 10, 0), ("other", 0, 0)]
    assert len(calls) == 1


# Each key written once

def test_replays_after_a_restart_write_no_key(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")

    def run():
        raw = jobs.S.read_journal(spark, str(landing), stream=True)
        state.write_changelog(state.dedup_updates(raw), out, str(tmp_path / "ck"), "once").awaitTermination()
        log = spark.read.option("basePath", out).parquet(f"{out}/batch=*")
        return sorted((r.batch, r.seqnum) for r in log.collect())

    land(spark, landing, "f2", [1, 2, 3], hour=2)
    assert run() == [(0, 1), (0, 2), (0, 3)]
    land(spark, landing, "f3", [2, 3], hour=3)
    assert run() == [(0, 1), (0, 2), (0, 3)]
    land(spark, landing, "f1", [3, 4], hour=1)  # an earlier copy of 3 arrives late and takes its place
    assert run()[3:] == [(2, 3), (2, 4)]


# Positions saved while the stream runs

def test_saved_positions_take_effect_in_the_next_batch(spark, tmp_path):
    landing, saves = tmp_path / "landing", str(tmp_path / "saves")

    def save(*made):
        table = [("h", START + timedelta(hours=hour), cursor) for hour, cursor in made]
        spark.createDataFrame(table, "host string, saved_at timestamp, cursor string").write.mode("append").parquet(saves)

    save((0, "s=j1;i=2"), (0, "unreadable"), (40, "s=j1;i=1"))
    land(spark, landing, "f1", [1, 2, 3], hour=1)
    land(spark, landing, "f0", [1], hour=-1)
    query = resume.start_resuming(jobs.S.read_journal(spark, str(landing), stream=True), lambda s: s.read.parquet(saves),
                                  str(tmp_path / "out"), str(tmp_path / "ck"), trigger="200 milliseconds")
    try:
        query.processAllAvailable()
        save((30, "s=j1;i=5"), (60, "s=j1;i=9"))
        land(spark, landing, "f2", [4, 5, 6], hour=31)
        land(spark, landing, "f3", [4], hour=2)
        land(spark, landing, "f4", [1], hour=31, journal="j2")
        land(spark, landing, "f5", [8, 10], hour=60)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(str(tmp_path / "out")).select("file_path", "seqnum", "position")
    assert rows(got) == [("f0", 1, None), ("f1", 3, 2), ("f2", 6, 5), ("f3", 4, 2), ("f4", 1, None), ("f5", 10, 9)]


def test_positions_equal_a_look_at_every_save(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    saved = [(r.cursor_sid, r.saved_at, r.cursor_seq) for r in J.saved_positions(jobs.saves(spark, folder)).collect()]
    expected = []
    for r in J.parse_journal(jobs.lines(spark, folder)).collect():
        position = max((n for sid, at, n in saved if sid == r.seqnum_id and at <= r.landed_at), default=None)
        if position is None or r.seqnum > position:
            expected.append((r.file_path, r.line_no, position))
    got = jobs.resume_after_cursor_stream(spark, folder).select("file_path", "line_no", "position")
    assert rows(got) == sorted(expected, key=repr)


# Failure runs while they last

def test_runs_are_corrected_by_late_deliveries(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    good, late = "cpu 1 2 3 4 5 6 7 8", START + timedelta(hours=23, minutes=57)

    def run(*samples):
        """Samples are minutes from three before midnight, and whether they failed."""
        made = [("h", "b", late + timedelta(minutes=m), None if failed else good, START) for m, failed in samples]
        spark.createDataFrame(made, STAT_SNAPSHOTS).write.mode("append").parquet(str(landing))
        snaps = jobs.S.read_cpu_snapshots(spark, str(landing), stream=True)
        state.write_changelog(state.streak_updates(snaps), out, str(tmp_path / "ck"), "streaks").awaitTermination()
        got = state.join_streaks(state.read_changelog(spark, out, ["host", "boot_id", "day"]))
        assert rows(got) == rows(C.sample_failure_streaks(jobs.S.read_cpu_snapshots(spark, str(landing))))
        return sorted((r.failures, r.tripped) for r in got.collect())

    assert run((0, True), (1, True), (2, True), (3, True), (4, True)) == [(5, False)]
    assert run((5, True)) == [(6, True)]
    assert run((6, False), (7, True)) == [(1, False), (6, True)]
    assert run((2, False)) == [(1, False), (6, True)]  # one failed delivery is enough for a failed sample
    assert run((6, True), (1442, True)) == [(9, True)]
    assert run((1441, False), (-1, False)) == [(1, False), (8, True)]


def test_streaks_and_agent_jobs_equal_their_batch_forms(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert rows(jobs.sample_failure_streaks_stream(spark, folder)) == rows(jobs.sample_failure_streaks(spark, folder))
    report = {r.source: r for r in jobs.agent_ingest_stream(spark, folder).collect()}
    lines = jobs.lines(spark, folder)
    assert report["journal"].written == J.parse_journal(lines).select(*JOURNAL_COLUMNS).count()
    assert (report["journal"].rejected, report["cpu"].rejected) == (J.journal_rejects(lines).count(), jobs.cpu_rejects(spark, folder).count())
