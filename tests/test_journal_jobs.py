"""Journal jobs against brute-force Python over whole project tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from hostlake import jobs
from tests import models
from tests.folders import available

SUBS = available("sf0.01", "odd")
UTC = dt.timezone.utc


def _utc(v):
    return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)


@pytest.fixture(scope="module", params=SUBS)
def landed(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    rows = jobs.read_journal(spark, folder).collect()
    accepted = []
    for r in rows:
        reason, rec = models.classify(r.line)
        if reason is None and rec is not None:
            t = models.typed(rec)
            t.update(file_path=r.file_path, line_no=r.line_no, host=r.host, landed_at=_utc(r.landed_at))
            t["ts"] = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=t["ts_us"])
            accepted.append(t)
    return folder, rows, accepted


def first_landed(accepted):
    best, copies = {}, Counter()
    for a in accepted:
        k = (a["seqnum_id"], a["seqnum"])
        copies[k] += 1
        if k not in best or (a["landed_at"], a["file_path"], a["line_no"]) < (
            best[k]["landed_at"], best[k]["file_path"], best[k]["line_no"]
        ):
            best[k] = a
    return best, copies


def test_dedup_landed_journal(spark, landed):
    folder, _, accepted = landed
    best, copies = first_landed(accepted)
    got = {(r.seqnum_id, r.seqnum): r for r in jobs.dedup_landed_journal(spark, folder).collect()}
    assert set(got) == set(best)
    for k, exp in best.items():
        assert (got[k].file_path, got[k].line_no, got[k].copies) == (exp["file_path"], exp["line_no"], copies[k])


def test_unit_daily_errors(spark, landed):
    folder, _, accepted = landed
    best, _ = first_landed(accepted)
    exp = Counter()
    err = Counter()
    for a in best.values():
        k = (a["ts"].date(), a["systemd_unit"])
        exp[k] += 1
        err[k] += 1 if (a["priority"] is not None and a["priority"] <= 3) else 0
    got = {(r.date, r.systemd_unit): (r.records, r.errors) for r in jobs.unit_daily_errors(spark, folder).collect()}
    assert got == {k: (exp[k], err[k]) for k in exp}


def test_parse_failure_counts(spark, landed):
    folder, rows, _ = landed
    exp = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        reason, rec = models.classify(r.line)
        if models.blank(r.line):
            continue
        e = exp[r.host]
        e[0] += 1
        if reason is None:
            e[1] += 1
        elif reason == "malformed_json":
            e[3] += 1
        else:
            e[2] += 1
    got = {r.host: (r.lines, r.accepted, r.gate_failures, r.malformed, r.warnings)
           for r in jobs.parse_failure_counts(spark, folder).collect()}
    assert got == {h: (*v, v[2] // 100) for h, v in exp.items()}


def _cursor(c):
    import re

    s = re.search(r"(?:^|;)s=([^;]*)", c)
    i = re.search(r"(?:^|;)i=([^;]*)", c)
    sid = s.group(1) if s else None
    seq = None
    if i and re.fullmatch(r"[0-9a-fA-F]+", i.group(1)):
        v = int(i.group(1), 16)
        seq = v if v < (1 << 63) else None
    return sid, seq


def test_resume_after_cursor(spark, landed):
    folder, _, accepted = landed
    pos = {}
    for s in jobs.saves(spark, folder).collect():
        sid, seq = _cursor(s.cursor)
        if sid is not None and seq is not None:
            pos[sid] = max(pos.get(sid, seq), seq)
    exp = {(a["file_path"], a["line_no"]) for a in accepted
           if a["seqnum_id"] not in pos or a["seqnum"] > pos[a["seqnum_id"]]}
    got = {(r.file_path, r.line_no) for r in jobs.resume_after_cursor(spark, folder).collect()}
    assert got == exp


def test_incremental_rounds_sequential_replay(spark, landed):
    folder, _, accepted = landed
    rounds = defaultdict(list)
    for a in accepted:
        rounds[a["landed_at"].date()].append(a)
    kept, position = set(), {}
    for day in sorted(rounds):
        this = [a for a in rounds[day] if a["seqnum_id"] not in position or a["seqnum"] > position[a["seqnum_id"]]]
        for a in this:
            kept.add((a["file_path"], a["line_no"], day))
        for a in this:
            position[a["seqnum_id"]] = max(position.get(a["seqnum_id"], a["seqnum"]), a["seqnum"])
    got = {(r.file_path, r.line_no, r.round) for r in jobs.incremental_rounds(spark, folder).collect()}
    assert got == kept


def test_error_bursts(spark, landed):
    folder, _, accepted = landed
    best, _ = first_landed(accepted)
    per_host = defaultdict(list)
    for a in best.values():
        if a["priority"] is not None and a["priority"] <= 3:
            per_host[a["host"]].append((a["ts"], a["systemd_unit"]))
    exp = {}
    for host, errs in per_host.items():
        errs.sort(key=lambda x: x[0])
        start, prev, group = None, None, []
        for ts, unit in errs + [(None, None)]:
            if ts is None or prev is None or (ts - prev).total_seconds() > 60:
                if group:
                    exp[(host, start)] = (prev, len(group), len({u for u in group if u is not None}))
                start, group = ts, []
            group.append(unit)
            prev = ts if ts is not None else prev
    got = {(r.host, _utc(r.burst_start)): (_utc(r.burst_end), r.errors, r.units)
           for r in jobs.error_bursts(spark, folder).collect()}
    assert got == exp


def test_realtime_regressions(spark, landed):
    folder, _, accepted = landed
    best, _ = first_landed(accepted)
    by_sid = defaultdict(list)
    for a in best.values():
        by_sid[a["seqnum_id"]].append((a["seqnum"], a["ts"]))
    exp = set()
    for sid, recs in by_sid.items():
        recs.sort()
        for (ps, pt), (s, t) in zip(recs, recs[1:]):
            if t < pt:
                exp.add((sid, s, ps))
    got = {(r.seqnum_id, r.seqnum, r.prev_seqnum) for r in jobs.realtime_regressions(spark, folder).collect()}
    assert got == exp


def test_latest_cursors_of_landed_and_upsert(spark, landed):
    folder, _, accepted = landed
    top = {}
    for a in accepted:
        k = a["seqnum_id"]
        cand = (a["seqnum"], a["cursor"])
        if k not in top or cand[0] > top[k][0] or (cand[0] == top[k][0] and cand[1] < top[k][1]):
            top[k] = cand
    saved = {}
    for s in jobs.saves(spark, folder).collect():
        sid, seq = _cursor(s.cursor)
        if sid is None or seq is None:
            continue
        cand = (seq, _utc(s.saved_at), s.cursor)
        if sid not in saved or cand[:2] > saved[sid][:2]:
            saved[sid] = cand
    exp = {}
    for sid in set(top) | set(saved):
        l, s = top.get(sid), saved.get(sid)
        if s is None or (l is not None and l[0] >= s[0]):
            exp[sid] = (l[0], l[1], "landed")
        else:
            exp[sid] = (s[0], s[2], "saved")
    got = {r.seqnum_id: (r.last_seqnum, r.cursor, r.origin) for r in jobs.cursor_table_upsert(spark, folder).collect()}
    assert got == exp
    stream = {r.seqnum_id: (r.last_seqnum, r.cursor) for r in jobs.latest_cursors_stream(spark, folder).collect()}
    assert stream == top


def test_host_silence_gaps(spark, landed):
    folder, _, accepted = landed
    best, _ = first_landed(accepted)
    times = defaultdict(list)
    for a in best.values():
        times[a["host"]].append(a["ts"])
    for s in jobs.read_cpu_snapshots(spark, folder).collect():
        times[s.host].append(_utc(s.ts))
    exp = set()
    for host, ts in times.items():
        ts.sort()
        for p, c in zip(ts, ts[1:]):
            if (c - p).total_seconds() > 900:
                exp.add((host, p, c))
    got = {(r.host, _utc(r.gap_start), _utc(r.gap_end)) for r in jobs.host_silence_gaps(spark, folder).collect()}
    assert got == exp


def test_simple_record_reports(spark, landed):
    folder, _, accepted = landed
    best, _ = first_landed(accepted)
    recs = list(best.values())
    prio = Counter((a["host"], a["priority"]) for a in recs)
    assert {(r.host, r.priority): r.records for r in jobs.priority_counts_by_host(spark, folder).collect()} == dict(prio)

    per_day = defaultdict(Counter)
    for a in recs:
        if a["systemd_unit"] is not None:
            per_day[a["ts"].date()][a["systemd_unit"]] += 1
    exp_top = {}
    for day, c in per_day.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (unit, n) in enumerate(ranked, 1):
            exp_top[(day, i)] = (unit, n)
    assert {(r.date, r.rank): (r.systemd_unit, r.records) for r in jobs.top_units_by_volume(spark, folder).collect()} == exp_top

    logins = defaultdict(list)
    for a in recs:
        m = a["message"]
        if a["syslog_identifier"] == "sshd" and m is not None and m.startswith("Failed password for ") and " from " in m:
            addr = m.split(" from ", 1)[1].split()[0] if m.split(" from ", 1)[1].split() else ""
            if addr:
                logins[addr].append((a["host"], a["ts"]))
    got = {r.address: (r.attempts, r.hosts, _utc(r.first_ts), _utc(r.last_ts)) for r in jobs.login_failures(spark, folder).collect()}
    assert got == {k: (len(v), len({h for h, _ in v}), min(t for _, t in v), max(t for _, t in v)) for k, v in logins.items()}

    kills = Counter((a["host"], a["ts"].date()) for a in recs
                    if a["transport"] == "kernel" and a["message"] is not None and "Out of memory: Killed process" in a["message"])
    assert {(r.host, r.date): r.kills for r in jobs.oom_kills(spark, folder).collect()} == dict(kills)

    delays = defaultdict(list)
    for a in recs:
        delays[a["host"]].append((a["landed_at"] - a["ts"]).total_seconds())
    got = {r.host: (r.records, round(r.avg_delay_s, 3), round(r.max_delay_s, 3), r.late) for r in jobs.landing_delay(spark, folder).collect()}
    assert got == {h: (len(d), round(sum(d) / len(d), 3), round(max(d), 3), sum(1 for x in d if x > 3600)) for h, d in delays.items()}


def test_sequence_reports(spark, landed):
    folder, _, accepted = landed
    stored = [r for r in jobs.read_lake_journal(spark, folder).collect()]
    seen = defaultdict(set)
    for a in accepted:
        seen[a["seqnum_id"]].add(a["seqnum"])
    for r in stored:
        seen[r.seqnum_id].add(r.seqnum)
    exp = {k: (min(v), max(v), len(v), max(v) - min(v) + 1 - len(v)) for k, v in seen.items()}
    got = {r.seqnum_id: (r.min_seqnum, r.max_seqnum, r.seen, r.missing) for r in jobs.seqnum_gaps(spark, folder).collect()}
    assert got == exp

    status = []
    for s in jobs.saves(spark, folder).collect():
        sid, seq = _cursor(s.cursor)
        if sid is None or seq is None:
            status.append((s.cursor, "unreadable"))
        elif sid not in seen:
            status.append((s.cursor, "unknown_journal"))
        elif seq > max(seen[sid]):
            status.append((s.cursor, "ahead"))
        else:
            status.append((s.cursor, "ok"))
    assert sorted((r.cursor, r.status) for r in jobs.stale_cursors(spark, folder).collect()) == sorted(status)

    per_host = defaultdict(list)
    for a in accepted:
        per_host[a["host"]].append((a["seqnum_id"], a["seqnum"]))
    exp = {h: (len(v), len(set(v))) for h, v in per_host.items()}
    assert {r.host: (r.lines, r.records) for r in jobs.replay_summary(spark, folder).collect()} == exp


def _is_error(a):
    return a["priority"] is not None and a["priority"] <= 3


def test_reports_by_boot(spark, landed):
    folder, _, accepted = landed
    boots, kernel = defaultdict(list), defaultdict(list)
    for a in first_landed(accepted)[0].values():
        if a["boot_id"] is not None:
            boots[a["host"], a["boot_id"]].append(a)
            if a["transport"] == "kernel":
                kernel[a["host"], a["boot_id"]].append(a)
    times = lambda group: [a["ts"] for a in group]
    got = {(r.host, r.boot_id): (_utc(r.first_ts), _utc(r.last_ts), r.records, r.units) for r in jobs.boot_sessions(spark, folder).collect()}
    assert got == {k: (min(times(g)), max(times(g)), len(g), len({a["systemd_unit"] for a in g} - {None})) for k, g in boots.items()}
    got = {(r.host, r.boot_id): (r.records, r.errors, _utc(r.first_ts)) for r in jobs.kernel_messages_by_boot(spark, folder).collect()}
    assert got == {k: (len(g), sum(map(_is_error, g)), min(times(g))) for k, g in kernel.items()}

    plain = lambda boot: boot.replace("-", "").lower()
    records, samples = Counter(), defaultdict(set)
    for (host, boot), group in boots.items():
        records[host, plain(boot)] += len(group)
    for r in jobs.read_cpu_snapshots(spark, folder).collect():
        if r.boot_id is not None:
            samples[r.host, plain(r.boot_id)].add(r.ts)
    got = {(r.host, r.boot_id): (r.journal_records, r.cpu_samples, r.in_both) for r in jobs.boot_id_alignment(spark, folder).collect()}
    both = {k: (records[k], len(samples.get(k, ()))) for k in {*records, *samples}}
    assert {k: v for k, v in got.items() if k[1] is not None} == {k: (a, b, a > 0 and b > 0) for k, (a, b) in both.items()}


def test_reports_on_identity_and_keys(spark, landed):
    folder, _, accepted = landed
    hosts, keys, identifiers = defaultdict(list), defaultdict(list), defaultdict(list)
    for a in first_landed(accepted)[0].values():
        hosts[a["host"]].append(a["fields"])
        identifiers[a["syslog_identifier"]].append(_is_error(a))
        for key, value in a["fields"].items():
            keys[key].append((a["host"], isinstance(value, str)))
    texts = lambda group, key: [f[key] for f in group if isinstance(f.get(key), str)]
    got = {r.host: (r.machine_ids, r.hostnames, r.records_without_id) for r in jobs.host_identity(spark, folder).collect()}
    assert got == {
        h: (sorted(set(texts(g, "_MACHINE_ID"))), sorted({x.lower() for x in texts(g, "_HOSTNAME")}), len(g) - len(texts(g, "_MACHINE_ID")))
        for h, g in hosts.items()
    }
    got = {r.key: (r.records, r.hosts, r.non_string) for r in jobs.residual_key_frequency(spark, folder).collect()}
    assert got == {k: (len(g), len({h for h, _ in g}), sum(not is_text for _, is_text in g)) for k, g in keys.items()}
    got = {r.syslog_identifier: (r.records, r.errors, round(r.error_share, 12)) for r in jobs.identifier_error_share(spark, folder).collect()}
    assert got == {k: (len(g), sum(g), round(sum(g) / len(g), 12)) for k, g in identifiers.items()}


def test_quality_of_accepted_lines(spark, landed):
    folder, _, accepted = landed
    rates = jobs.journal_null_rates(spark, folder).collect()
    assert len({r.column_name for r in rates}) == len(rates) == 10
    for r in rates:
        nulls = sum(a[r.column_name] is None for a in accepted)
        assert (r.rows, r.nulls, round(r.null_share, 12)) == (len(accepted), nulls, round(nulls / len(accepted), 12))

    def part(cursor, name):
        return next((x[2:] for x in cursor.split(";") if x.startswith(f"{name}=")), None)

    expected = Counter()
    for a in accepted:
        sid, place = part(a["cursor"], "s"), part(a["cursor"], "i")
        try:
            seq = int(place, 16) if place and place.isalnum() and int(place, 16) < 1 << 63 else None
        except ValueError:
            seq = None
        if (sid, seq) != (a["seqnum_id"], a["seqnum"]):
            expected[a["file_path"], a["line_no"], a["seqnum_id"], a["seqnum"], a["cursor"], sid or None, seq] += 1
    columns = ["file_path", "line_no", "seqnum_id", "seqnum", "cursor", "cursor_sid", "cursor_seq"]
    assert Counter(map(tuple, jobs.cursor_consistency(spark, folder).select(columns).collect())) == expected


def test_errors_beside_load(spark, landed):
    folder, _, accepted = landed
    records, errors = Counter(), Counter()
    for a in first_landed(accepted)[0].values():
        hour = a["host"], a["ts"].replace(minute=0, second=0, microsecond=0)
        records[hour] += 1
        errors[hour] += _is_error(a)
    busy = {(r.host, _utc(r.hour_start)): r.busy for r in jobs.cpu_shares_hourly(spark, folder).collect()}
    got = {(r.host, _utc(r.hour_start)): (r.records, r.errors, r.busy) for r in jobs.errors_vs_cpu_busy(spark, folder).collect()}
    assert set(got) == {*records, *busy}
    for k, (n, bad, share) in got.items():
        assert (n, bad) == (records[k], errors[k]) and share == (pytest.approx(busy[k]) if busy.get(k) is not None else None)


def test_merged_sources_keep_every_row(spark, landed):
    folder, _, accepted = landed
    merged = jobs.merge_sources(spark, folder)
    rows = merged.select("source", "host", "ts", "seqnum", "message", "cpu", "idle").collect()
    journal = Counter((r.host, _utc(r.ts), r.seqnum, r.message, r.cpu, r.idle) for r in rows if r.source == "journal")
    assert journal == Counter((a["host"], a["ts"], a["seqnum"], a["message"], None, None) for a in accepted)
    cpu = Counter((r.host, r.ts, r.seqnum, r.message, r.cpu, r.idle) for r in rows if r.source == "cpu")
    expected = jobs.parse_cpu(spark, folder).select("host", "ts", "cpu", "idle").collect()
    assert cpu == Counter((r.host, r.ts, None, None, r.cpu, r.idle) for r in expected)
    assert len(rows) == journal.total() + cpu.total()


def test_estimates_stay_within_their_bounds(spark, landed):
    folder, _, accepted = landed
    units, per_host, days = defaultdict(set), Counter(), defaultdict(Counter)
    for a in first_landed(accepted)[0].values():
        per_host[a["host"]] += 1
        units[a["host"]] |= {a["systemd_unit"]} - {None}
        days[a["ts"].date()][a["syslog_identifier"]] += 1
    got = {r.host: r for r in jobs.approx_distinct_units(spark, folder).collect()}
    assert {h: r.records for h, r in got.items()} == dict(per_host)
    assert all(abs(r.units_estimate - len(units[h])) <= 0.05 * len(units[h]) for h, r in got.items())
    found = {(r.date, r.syslog_identifier): r for r in jobs.approx_top_identifiers(spark, folder).collect()}
    for day, counts in days.items():
        n = counts.total()
        assert {(day, i) for i, c in counts.items() if i is not None and c >= 0.05 * n} <= set(found)
    for (day, identifier), r in found.items():
        n, true = days[day].total(), days[day][identifier]
        assert r.day_records == n and true >= 0.04 * n and abs(r.est_records - true) <= 0.01 * n
