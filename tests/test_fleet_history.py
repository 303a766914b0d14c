"""Volume forecast, memory-kill reports through the file index, and logins after failures, against plain Python."""

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from hostlake import jobs
from hostlake.operators import file_index
from hostlake.operators import journal_reports as R
from hostlake.operators.lake import REFILED, scan_time_range, write_lake

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# Forecast

def expected_forecast(times):
    counts, active, out = Counter((h, t.date(), t.hour) for h, t in times), {}, []
    for h, t in times:
        active.setdefault(h, set()).add(t.date())
    for h, days in active.items():
        for day in [*sorted(days), max(days) + timedelta(days=1)]:
            earlier = [d for d in days if d < day]
            for hour in range(24):
                n = counts[h, day, hour] if day in days else None
                mean = sum(counts[h, d, hour] for d in earlier) / len(earlier) if earlier else None
                out.append((h, day, hour, n, len(earlier), mean, n / mean if n is not None and mean else None))
    return sorted(out, key=repr)


def test_forecast_fills_quiet_hours(spark):
    times = [("a", START + timedelta(hours=h)) for h in (0, 0, 1, 24, 72, 72, 72, 73)] + [("b", START + timedelta(hours=5))]
    got = R.volume_forecast(spark.createDataFrame(times, "host string, ts timestamp"))
    assert rows(got) == expected_forecast(times)
    assert {r.date for r in got.where("records is null").collect()} == {date(2026, 3, 6), date(2026, 3, 3)}


def test_forecast_over_all_records(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    best = {}
    for r in jobs.stored_journal(spark, folder).collect():
        best[r.seqnum_id, r.seqnum] = min(best.get((r.seqnum_id, r.seqnum), (r.ts, r.host)), (r.ts, r.host))
    for r in jobs.dedup_landed_journal(spark, folder).collect():
        best.setdefault((r.seqnum_id, r.seqnum), (r.ts, r.host))
    utc = [(h, t.astimezone(timezone.utc)) for t, h in best.values()]
    assert rows(jobs.journal_volume_forecast(spark, folder)) == expected_forecast(utc)


# File index

@pytest.fixture
def lake(spark, tmp_path):
    """A lake of many files on two hosts, with two memory kills close together, copies, and a batch filed under another hour."""
    def row(n, minute, host="h1", message="m", transport="kernel"):
        return ("c", n, START + timedelta(minutes=minute), n, "j", message, 3, None, None, None, None, None, None, None, transport, "{}", host)

    kill = "Out of memory: Killed process 7 (made up)"
    batches = [[row(i, 60 * i + m) for m in range(0, 60, 7)] for i in range(12)]
    batches += [[row(100, 200, message=kill), row(101, 195), row(102, 189)], [row(103, 204, message=kill), row(101, 195)],
                [row(104, 200, "h2"), row(105, 201, "h2", kill, "syslog")], [row(106, 30), row(107, 199)]]
    for batch in batches:
        write_lake(spark.createDataFrame(batch, REFILED).coalesce(1), str(tmp_path), "journal", schema=REFILED)
    whole = file_index.read_lake(spark, str(tmp_path), "journal", REFILED)
    file_index.write_file_index(whole, f"{tmp_path}/index")
    return str(tmp_path), whole


def test_scans_by_index_open_few_files_and_miss_nothing(spark, lake):
    root, whole = lake
    for first, last in ((180, 204), (0, 0), (5000, 6000)):
        start, end = START + timedelta(minutes=first), START + timedelta(minutes=last)
        spans = spark.createDataFrame([("h1", start, end)], "host string, start timestamp, end timestamp")
        found = file_index.scan_spans(spark, root, "journal", f"{root}/index", spans, REFILED)
        within = lambda df: rows(scan_time_range(df, start, end + timedelta(microseconds=1)).where("host = 'h1'"))
        assert within(found) == within(whole)
        assert len(found.inputFiles()) < len(whole.inputFiles()) / 2 or first == 5000 and found.count() == 0


def test_kills_list_what_came_before(spark, lake):
    root, whole = lake
    records = {(r.host, r.seqnum, r.ts, r.message, r.transport) for r in whole.collect()}
    kills = [r for r in records if r[4] == "kernel" and "Out of memory: Killed process" in r[3]]
    expected = {(k[1], r[1], r[2]) for k in kills for r in records if r[0] == k[0] and k[2] - timedelta(seconds=600) <= r[2] <= k[2]}
    got = file_index.oom_postmortem(spark, root, f"{root}/index", schema=REFILED).collect()
    assert len(got) == len(expected) > 8 and {(r.kill_seqnum, r.seqnum, r.ts) for r in got} == expected


# Logins

def test_logins_count_failures_within_the_hour(spark):
    rng, events = random.Random(4), []
    for n in range(600):
        kind = rng.choice(["Failed password for root", "Failed password for root", "Accepted publickey for ops"])
        at = START + timedelta(seconds=rng.choice([0, 1, 3600, 3601, rng.randrange(20_000)]))
        events.append(("j", n, f"h{rng.randrange(4)}", at, "sshd", f"{kind} from 192.0.2.{rng.randrange(3)} port 1"))
    split = lambda m: (m.startswith("Failed"), m.split(" from ")[1].split()[0])
    expected = []
    for sid, n, host, at, _, message in events:
        failed, address = split(message)
        before = [e for e in events if split(e[5]) == (True, address) and at - timedelta(hours=1) <= e[3] < at]
        if before and not failed:
            expected.append((sid, n, host, at.timestamp(), address, len(before), len({e[2] for e in before}), max(e[3] for e in before).timestamp()))
    schema = "seqnum_id string, seqnum bigint, host string, ts timestamp, syslog_identifier string, message string"
    got = R.logins_after_failures(spark.createDataFrame(events, schema)).collect()
    assert len(expected) > 100
    assert sorted((r.seqnum_id, r.seqnum, r.host, r.ts.timestamp(), r.address, r.failures, r.failed_hosts, r.last_failure_ts.timestamp()) for r in got) == sorted(expected)
