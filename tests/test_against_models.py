"""Spark parsers against the plain-Python models, over whole project tables and the odd copy."""

import json

import pytest

from hostlake.operators import cpu as C
from hostlake.operators import journal as J
from hostlake.sources import read_cpu_snapshots, read_journal
from tests import models
from tests.folders import available

FOLDERS = available("sf0.01", "odd")


@pytest.mark.parametrize("sub", FOLDERS)
def test_journal_matches_model(spark, data_dir, sub):
    raw = read_journal(spark, f"{data_dir}/{sub}/journal_lines.parquet")
    lines = {(r.file_path, r.line_no): r.line for r in raw.collect()}
    expected_rows, expected_rejects = {}, {}
    for key, line in lines.items():
        reason, rec = models.classify(line)
        if reason is None and rec is not None:
            expected_rows[key] = models.typed(rec)
        elif reason is not None:
            expected_rejects[key] = reason
    got_rejects = {(r.file_path, r.line_no): r.reason for r in J.journal_rejects(raw).collect()}
    assert got_rejects == expected_rejects
    got = {(r.file_path, r.line_no): r for r in J.parse_journal(raw).collect()}
    assert set(got) == set(expected_rows)
    for key, exp in expected_rows.items():
        row = got[key]
        for col in ("cursor", "monotonic_ts", "seqnum", "seqnum_id", "message", "priority", "syslog_facility",
                    "syslog_identifier", "systemd_unit", "pid", "uid", "comm", "boot_id", "transport"):
            assert getattr(row, col) == exp[col], (key, col, getattr(row, col), exp[col])
        assert json.loads(row.fields) == exp["fields"], key


@pytest.mark.parametrize("sub", FOLDERS)
def test_journal_timestamps_are_epoch_micros(spark, data_dir, sub):
    raw = read_journal(spark, f"{data_dir}/{sub}/journal_lines.parquet")
    parsed = J.parse_journal(raw).selectExpr("file_path", "line_no", "unix_micros(ts) AS us")
    got = {(r.file_path, r.line_no): r.us for r in parsed.collect()}
    for r in raw.collect():
        reason, rec = models.classify(r.line)
        if reason is None and rec is not None:
            assert got[(r.file_path, r.line_no)] == models.strict_int(rec["__REALTIME_TIMESTAMP"])


@pytest.mark.parametrize("sub", FOLDERS)
def test_cpu_matches_model(spark, data_dir, sub):
    snaps = read_cpu_snapshots(spark, f"{data_dir}/{sub}/stat_snapshots.parquet")
    rows = snaps.collect()
    exp_rows, exp_rejects = [], []
    for r in rows:
        reason, parsed = models.cpu_parse(r.body)
        if reason:
            exp_rejects.append((r.host, r.boot_id, r.ts, reason))
        else:
            exp_rows.extend((r.host, r.boot_id, r.ts, *p) for p in parsed)
    got_rows = [tuple(x) for x in C.parse_cpu(snaps).collect()]
    got_rejects = [(x.host, x.boot_id, x.ts, x.reason) for x in C.cpu_rejects(snaps).collect()]
    assert sorted(got_rows, key=repr) == sorted(exp_rows, key=repr)
    assert sorted(got_rejects, key=repr) == sorted(exp_rejects, key=repr)
