"""Lake upkeep and fleet reports against plain Python over whole tables."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostlake import jobs
from hostlake.operators import cross as X
from hostlake.operators import journal as J
from hostlake.operators import journal_reports as R
from hostlake.plans import upkeep as U
from hostlake.schemas import COUNTERS, JOURNAL_COLUMNS
from hostlake.sources import read_journal
from tests.folders import available

HOUR = dt.timedelta(hours=1)
LINES = "file_path string, line_no int, host string, landed_at timestamp, line string"


@pytest.fixture(params=available("sf0.01", "odd"))
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def hour_of(ts):
    return f"{ts:%Y-%m-%d}", f"{ts:%H}"


@pytest.mark.parametrize("target_rows", [1_000_000, 40])
def test_compaction_keeps_every_record_once(spark, folder, tmp_path, target_rows):
    journal, cpu = jobs.stored_journal(spark, folder), jobs.stored_cpu(spark, folder)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in U.lake_compaction(journal, cpu, str(tmp_path / "new"), target_rows).collect()}
    expected = {}
    for source, stored in (("journal", journal), ("cpu", cpu)):
        rows, names = defaultdict(set), defaultdict(set)
        for r in stored.collect():
            key = (source, *hour_of(r.ts))
            rows[key].add(tuple(v for c, v in r.asDict().items() if c not in ("date", "hour", "file_name")) + (r.ts,))
            names[key].add(r.file_name)
        for key, kept in rows.items():
            times = [r[-1] for r in kept]
            expected[key] = (len(kept), min(times), max(times), -(-len(kept) // target_rows), len(names[key]))
    assert got == expected
    files = spark.read.parquet(str(tmp_path / "new/source=cpu")).groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] <= 2 * target_rows


def test_compaction_refuses_a_lake_that_lost_records(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(U, "read_lake", lambda s, root, source, schema: jobs.stored_journal(s, folder).select(*schema.fieldNames()).where("seqnum % 7 > 0"))
    with pytest.raises(RuntimeError):
        U.lake_compaction(jobs.stored_journal(spark, folder), jobs.stored_cpu(spark, folder), str(tmp_path / "new"))
    assert not (tmp_path / "new/complete").exists()


def test_thinned_cpu_history(spark, folder):
    columns = ["host", "boot_id", "ts", "cpu", *COUNTERS]
    stored = {tuple(r) for r in jobs.stored_cpu(spark, folder).select(*columns).collect()}
    cutoff = jobs.THIN_BEFORE.replace(tzinfo=None)
    first, last = {}, {}
    series = lambda r: (r[0], r[1], r[3])
    for r in stored:
        first[series(r)] = min(first.get(series(r), r[2]), r[2])
        if r[2] < cutoff:
            key = (series(r), hour_of(r[2]))
            last[key] = max(last.get(key, r[2]), r[2])
    expected = {r for r in stored if r[2] >= cutoff or r[2] in (first[series(r)], last[series(r), hour_of(r[2])])}
    out = jobs.cpu_lake_downsample(spark, folder)
    got = Counter(tuple(r) for r in out.collect())
    assert got == Counter(r + hour_of(r[2]) for r in expected) and len(expected) < len(stored)
    again, later = U.thinned(out, jobs.THIN_BEFORE), jobs.THIN_BEFORE + 30 * HOUR
    assert again.count() == len(expected)
    assert {tuple(r) for r in U.thinned(out, later).collect()} == {tuple(r) for r in U.thinned(jobs.stored_cpu(spark, folder), later).collect()}


def tolerant(value):
    if isinstance(value, str):
        value = value.strip(" ")
        return int(value) if re.fullmatch(r"[+-]?[0-9]+", value) and -(1 << 63) <= int(value) < 1 << 63 else None
    return value if type(value) is int and -(1 << 63) <= value < 1 << 63 else None


def test_recovered_rejects(spark, folder, tmp_path):
    known = {tuple(r) for r in jobs.parse_journal(spark, folder).select("seqnum_id", "seqnum").collect()}
    known |= {tuple(r) for r in jobs.stored_journal(spark, folder).select("seqnum_id", "seqnum").collect()}
    landed = {(r.file_path, r.line_no): r.landed_at for r in jobs.lines(spark, folder).collect()}
    expected, failing = {}, set()
    for r in jobs.journal_rejects(spark, folder).collect():
        record = {} if r.reason == "malformed_json" else json.loads(r.line)
        numbers = [tolerant(record.get(k)) for k in ("__REALTIME_TIMESTAMP", "__MONOTONIC_TIMESTAMP", "__SEQNUM")]
        if None in numbers or not isinstance(record.get("__SEQNUM_ID"), str) or not isinstance(record.get("__CURSOR"), str):
            failing.add((r.file_path, r.line_no, r.reason))
        elif (key := (record["__SEQNUM_ID"], numbers[2])) not in known:
            row = (landed[r.file_path, r.line_no], r.file_path, r.line_no, numbers[1], record["__CURSOR"])
            expected[key] = min(expected.get(key, row), row)
    root = str(tmp_path / "lake")
    run = lambda: U.journal_rejects_replay(jobs.lines(spark, folder), jobs.stored_journal(spark, folder), root)
    got = {(r.seqnum_id, r.seqnum): (r.file_path, r.line_no, r.monotonic_ts, r.cursor) for r in run().collect()}
    assert got == {k: v[1:] for k, v in expected.items()}
    kept = spark.read.parquet(f"{root}/quarantine").select("file_path", "line_no", "reason").collect()
    assert {tuple(r) for r in kept} == failing
    assert run().isEmpty()


def test_only_number_spelling_is_forgiven(spark, tmp_path):
    """Journal lines made up for the test."""
    base = {"__REALTIME_TIMESTAMP": "1772726506666729", "__MONOTONIC_TIMESTAMP": "5", "__SEQNUM_ID": "j", "__CURSOR": "c", "PRIORITY": "3"}
    seqnums = ['1', '" 2 "', '"3"', '4.0', '5e0', '"6x"', '9223372036854775808', '-8', 'true', '"\\t9"', '3']
    lines = [json.dumps(base)[:-1] + f', "__SEQNUM": {s}' + "}" for s in seqnums] + [json.dumps(base | {"__CURSOR": 1, "__SEQNUM": 12}), "{", " "]
    raw = spark.createDataFrame([("f", i, "h", dt.datetime(2026, 3, 1), line) for i, line in enumerate(lines)], LINES)
    stored = spark.createDataFrame([], "seqnum_id string, seqnum long")
    got = U.journal_rejects_replay(raw, stored, str(tmp_path / "lake")).select("seqnum", "priority", "ts").collect()
    assert sorted(r.seqnum for r in got) == [-8, 1, 2] and {r.priority for r in got} == {3}


def outbreaks(errors, window, min_hosts):
    """``errors`` maps a kind to its (ts, host) pairs."""
    out = []
    for kind, found in errors.items():
        runs = []
        for ts, _ in sorted(found):
            hosts = len({h for t, h in found if ts - window <= t <= ts})
            if hosts >= min_hosts:
                if not runs or ts - runs[-1][-1][0] > window:
                    runs.append([])
                runs[-1].append((ts, hosts))
        out += [(*kind, run[0][0], run[-1][0], len(run), max(h for _, h in run)) for run in runs]
    return sorted(out, key=str)


@pytest.mark.parametrize("window_s, min_hosts", [(3600, 3), (20_000, 2)])
def test_error_outbreaks(spark, folder, window_s, min_hosts):
    errors = defaultdict(list)
    records = jobs.dedup_landed_journal(spark, folder)
    for r in records.where("priority <= 3 and message is not null").collect():
        errors[r.systemd_unit, re.sub("[0-9]+", "#", r.message)].append((r.ts, r.host))
    got = sorted((tuple(r) for r in R.error_outbreaks(records, window_s, min_hosts).collect()), key=str)
    assert got == outbreaks(errors, dt.timedelta(seconds=window_s), min_hosts)


def test_outbreaks_at_the_edges_of_the_window(spark):
    """Errors made up for the test: ties, the window's exact end, no unit, and a host that repeats itself."""
    t = dt.datetime(2026, 3, 2, 10, 59)
    at = [(0, "a"), (0, "a"), (0, "b"), (1800, "a"), (3600, "c"), (3601, "d"), (7201, "a"), (7202, "b"), (14_403, "a"), (14_403, "b"), (14_403, "c")]
    rows = [(host, t + dt.timedelta(seconds=s), 3, f"error {s}", unit) for s, host in at for unit in (None, "x.service")]
    records = spark.createDataFrame(rows, "host string, ts timestamp, priority long, message string, systemd_unit string")
    got = sorted((tuple(r) for r in R.error_outbreaks(records).collect()), key=str)
    errors = {(unit, "error #"): [(r[1], r[0]) for r in rows if r[4] == unit] for unit in (None, "x.service")}
    assert got == outbreaks(errors, HOUR, 3) and len(got) == 4


def test_unit_uptime(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ends, messages = defaultdict(int), defaultdict(list)
    for r in J.dedup_landed_journal(read_journal(spark, f"{folder}/vm_manager_lines.parquet")).where("boot_id is not null").collect():
        ends[r.host, r.boot_id] = max(ends[r.host, r.boot_id], r.monotonic_ts)
        text, unit = r.message or "", json.loads(r.fields).get("UNIT")
        down = text.startswith("Stopped ") or ": Failed with result " in text or ": Deactivated successfully" in text
        if isinstance(unit, str) and (down or text.startswith("Started ")):
            messages[r.host, r.boot_id, unit].append((r.monotonic_ts, r.seqnum, r.seqnum_id, text.startswith("Started ")))
    expected = {}
    for key, found in messages.items():
        found.sort()
        end = ends[key[:2]]
        pairs = list(zip(found, found[1:] + [(end, 0, "", True)]))
        up, observed = sum(b[0] - a[0] for a, b in pairs if a[3]), end - found[0][0]
        expected[key] = (observed / 1e6, up / 1e6, sum(a[3] and not b[3] for a, b in pairs), up / observed if observed else None)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.unit_uptime(spark, folder).collect()}
    assert expected and got == expected


def test_fleet_daily_health(spark, folder):
    days = defaultdict(lambda: {"counts": Counter(), "boots": set(), "ticks": [0, 0]})
    boot = lambda b: b.replace("-", "").lower()
    for r in jobs.dedup_landed_journal(spark, folder).collect():
        day, text = days[r.host, r.ts.date()], r.message or ""
        day["boots"] |= {boot(r.boot_id)} if r.boot_id is not None else set()
        day["counts"].update({
            "records": 1, "errors": r.priority is not None and r.priority <= 3,
            "oom": r.transport == "kernel" and "Out of memory: Killed process" in text,
            "logins": r.syslog_identifier == "sshd" and text.startswith("Failed password for ")})
    rejected = {tuple(r) for r in jobs.cpu_rejects(spark, folder).select("host", "boot_id", "ts").collect()}
    for r in jobs.snapshots(spark, folder).select("host", "boot_id", "ts").distinct().collect():
        day = days[r.host, r.ts.date()]
        day["boots"].add(boot(r.boot_id))
        day["counts"].update({"samples": 1, "failed": tuple(r) in rejected})
    for r in jobs.cpu_usage(spark, folder).where("cpu = 'all' and valid").collect():
        ticks = days[r.host, r.ts.date()]["ticks"]
        ticks[0] += r.busy_ticks
        ticks[1] += r.total
    expected = {}
    for key, day in days.items():
        c, (busy, total) = day["counts"], day["ticks"]
        expected[key] = (c["records"], c["errors"], c["oom"], c["logins"], len(day["boots"]), c["samples"], c["failed"], busy / total if total else None)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.fleet_daily_health(spark, folder).collect()} == expected


def test_refiled_lake_keeps_every_row_under_its_own_hour(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    columns = ["seqnum_id", "seqnum", "ts", "host", "message", "fields"]
    refiled, stored = jobs.lake_refile(spark, folder).cache(), jobs.read_lake_journal(spark, folder)
    assert refiled.where("date <> date_format(ts, 'yyyy-MM-dd') or hour <> date_format(ts, 'HH')").isEmpty()
    assert refiled.count() == stored.count() > 0
    assert refiled.select(columns).exceptAll(stored.select(columns)).isEmpty()
