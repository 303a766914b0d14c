"""Edge cases on small rows built here (records and snapshots are made up for the test)."""

import datetime as dt
import time
import json

import pytest

from hostlake.operators import cpu as C
from hostlake.operators import journal as J
from hostlake.operators import lake as L
from hostlake.operators import routing as K
from hostlake.schemas import JOURNAL_LINES, STAT_SNAPSHOTS
from hostlake.sources.lake import read_lake

GATE = '"__CURSOR":"s=j1;i=2a","__REALTIME_TIMESTAMP":"1704067200000000","__MONOTONIC_TIMESTAMP":"9000","__SEQNUM":"42","__SEQNUM_ID":"j1"'
T0 = dt.datetime(2026, 3, 2, 0, 0)


def lines_df(spark, lines):
    rows = [("f.jsonl", i + 1, "h1", T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, JOURNAL_LINES)


def parse_one(spark, extra):
    line = "{" + GATE + ("," + extra if extra else "") + "}"
    return J.parse_journal(lines_df(spark, [line])).collect()


def test_full_record_is_typed(spark):
    (r,) = parse_one(spark, '"MESSAGE":"started","PRIORITY":"6","SYSLOG_FACILITY":"3","SYSLOG_IDENTIFIER":"systemd",'
                            '"_SYSTEMD_UNIT":"a.service","_PID":"1","_UID":"0","_COMM":"systemd","_BOOT_ID":"b","_TRANSPORT":"journal"')
    assert (r.cursor, r.seqnum, r.seqnum_id, r.monotonic_ts) == ("s=j1;i=2a", 42, "j1", 9000)
    assert (r.message, r.priority, r.syslog_facility, r.pid, r.uid, r.transport) == ("started", 6, 3, 1, 0, "journal")
    assert json.loads(r.fields) == {}


def test_required_keys_only_gives_null_columns(spark):
    (r,) = parse_one(spark, "")
    assert all(getattr(r, c) is None for c in
               ["message", "priority", "syslog_facility", "syslog_identifier", "systemd_unit", "pid", "uid", "comm",
                "boot_id", "transport"])
    assert r.fields == "{}"


@pytest.mark.parametrize("msg,expected", [
    ("[104,105,32,255]", "hi �"),
    ("[97,255,254,98]", "a�b"),
    ("[239,191,189,255]", "��"),
    ("[]", ""),
    ('["a"]', None),
    ("[1,null]", None),
    ("7", None),
    ("null", None),
    ("[104.9,-151]", "hi"),
])
def test_message_decoding(spark, msg, expected):
    (r,) = parse_one(spark, f'"MESSAGE":{msg}')
    assert r.message == expected


@pytest.mark.parametrize("value", ["6", '" 6"', '"n/a"', '"6.0"', '"1e3"', '""', '"99999999999999999999"'])
def test_invalid_priority_is_null_and_not_residual(spark, value):
    (r,) = parse_one(spark, f'"PRIORITY":{value}')
    assert r.priority is None
    assert "PRIORITY" not in json.loads(r.fields)


@pytest.mark.parametrize("value,expected", [('"+6"', 6), ('"-6"', -6), ('"06"', 6)])
def test_signed_and_zero_led_integers(spark, value, expected):
    (r,) = parse_one(spark, f'"PRIORITY":{value}')
    assert r.priority == expected


def test_residual_keys_keep_types_and_lookalikes(spark):
    (r,) = parse_one(spark, '"_EXE":"/bin/x","priority":"3","N":5,"L":[1,"a"],"O":{"k":null},"Z":null')
    assert json.loads(r.fields) == {"_EXE": "/bin/x", "priority": "3", "N": 5, "L": [1, "a"], "O": {"k": None}, "Z": None}


def test_repeated_key_keeps_last(spark):
    (r,) = parse_one(spark, '"PRIORITY":"3","PRIORITY":"5"')
    assert r.priority == 5


REQUIRED = {"__REALTIME_TIMESTAMP": '"7"', "__MONOTONIC_TIMESTAMP": '"7"', "__SEQNUM": '"7"', "__SEQNUM_ID": '"j"', "__CURSOR": '"c"'}


def record(**changed):
    """A record's JSON with some required keys changed, or left out where the change is None."""
    return "{" + ",".join(f'"{k}":{v}' for k, v in (REQUIRED | changed).items() if v is not None) + "}"


@pytest.mark.parametrize("reason,line", [
    ("malformed_json", record()[:-1]),
    ("malformed_json", record() + record()),
    ("malformed_json", f"[{record()}]"),
    ("bad_realtime", record(__REALTIME_TIMESTAMP='"7 "')),
    ("bad_monotonic", record(__MONOTONIC_TIMESTAMP='"7s"')),
    ("bad_seqnum", record(__SEQNUM="7")),
    ("bad_seqnum_id", record(__SEQNUM_ID="null")),
    ("bad_cursor", record(__CURSOR=None)),
])
def test_each_reject_reason(spark, reason, line):
    raw = lines_df(spark, [line])
    assert [(r.reason, r.line) for r in J.journal_rejects(raw).collect()] == [(reason, line)]
    assert J.parse_journal(raw).isEmpty()


def test_first_bad_key_gives_the_reason_and_blank_lines_none(spark):
    broken, lines = {}, []
    for key in reversed(REQUIRED):
        broken[key] = "[]"
        lines.append(record(**broken))
    raw = lines_df(spark, [*lines, "", " \t", record(__CURSOR='""', __SEQNUM_ID='""')])
    found = sorted((r.line_no, r.reason) for r in J.journal_rejects(raw).collect())
    assert [reason for _, reason in found] == ["bad_cursor", "bad_seqnum_id", "bad_seqnum", "bad_monotonic", "bad_realtime"]
    (counts,) = J.parse_failure_counts(raw).collect()
    assert (counts.lines, counts.accepted, counts.gate_failures, counts.malformed, counts.warnings) == (6, 1, 5, 0, 0)


def snaps_df(spark, bodies):
    rows = [("h1", "b-1", T0 + dt.timedelta(seconds=10 * i), body, T0) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, STAT_SNAPSHOTS)


GOOD = "cpu  31 0 12 900 4 0 2 0 0 0\ncpu0 10 0 5 450 1 0 1 0 0 0\ncpu1 20 0 7 450 3 0 1 0 0 0\nintr 77 1"


def test_cpu_parse_and_reasons(spark):
    bodies = [
        GOOD,
        "cpu  1 2 3 4 5 6 7\ncpu0 1 2 3 4 5 6 7 8",
        "cpu  1 2 3 4 5 6 7 8\ncpu0 1 2 3 x 5 6 7 8",
        "cpu  1 2 3 4 5 6 7 8 9 10 11\r\ncpufreq\t1 2 3 4 5 6 7 8 ",
        "intr 77 1",
        None,
        "cpu  1 2 3 4 5 6 7 99999999999999999999",
    ]
    s = snaps_df(spark, bodies)
    rejects = [r.reason for r in C.cpu_rejects(s).orderBy("ts").collect()]
    assert rejects == ["too_few_fields", "bad_counter", "no_cpu_lines", "read_error", "bad_counter"]
    rows = C.parse_cpu(s).orderBy("ts", "cpu").collect()
    assert [(r.cpu, r.user, r.steal) for r in rows] == [("0", 10, 0), ("1", 20, 0), ("all", 31, 0), ("all", 1, 8), ("freq", 1, 8)]


def test_failure_streak_trips_on_sixth(spark):
    bad = "intr 1"
    s = snaps_df(spark, [bad] * 5 + [GOOD] + [bad] * 6)
    streaks = sorted((r.failures, r.tripped) for r in C.sample_failure_streaks(s).collect())
    assert streaks == [(5, False), (6, True)]


def test_reconcile_flags_missing_total(spark):
    s = snaps_df(spark, [GOOD, "cpu0 1 1 1 1 1 1 1 1"])
    rec = C.reconcile_cpu(C.parse_cpu(s)).collect()
    ok = {(r.ts, r.counter): (r.diff, r.ok) for r in rec}
    assert ok[(T0, "user")] == (1, True) and ok[(T0, "idle")] == (0, True)
    assert ok[(T0 + dt.timedelta(seconds=10), "user")] == (None, False)


def test_routing_drops_unregistered(spark):
    events = spark.createDataFrame([("disk", 7), ("disk", 8), ("fan", 9), ("net", 10), (None, 11)], "source string, n int")
    routes = spark.createDataFrame([("p", "net", 10, 10), ("p", "disk", 10, 10)], "profile string, source string, max_rows bigint, max_age_ms bigint")
    routed, report = K.route_by_source(events, routes, "p")
    assert set(routed) == {"disk", "net"}
    assert {name: sorted(r.n for r in rows.collect()) for name, rows in routed.items()} == {"disk": [7, 8], "net": [10]}
    assert {r.source: (r.registered, r.rows) for r in report.collect()}["fan"] == (False, 1)
    bad = spark.createDataFrame([("q", "a", 0, 10), ("d", "a", 1, 1), ("d", "a", 2, 2)], routes.schema)
    with pytest.raises(K.InvalidProfile):
        K.profile_routes(bad, "q")
    with pytest.raises(K.InvalidProfile):
        K.profile_routes(bad, "d")
    with pytest.raises(K.InvalidProfile):
        K.profile_routes(bad, "missing")


def test_write_lake_round_trip_and_checks(spark, tmp_path):
    raw = lines_df(spark, ["{" + GATE + ',"MESSAGE":[104,255]}', "{" + GATE + "}"])
    rows = J.parse_journal(raw, keep=["file_path", "line_no", "host"])
    root = str(tmp_path / "lake")
    back = L.write_and_read(rows, root, "journal")
    assert sorted(map(tuple, back.drop("date", "hour").collect())) == sorted(map(tuple, rows.collect()))
    assert {(r.date, r.hour) for r in back.collect()} == {("2024-01-01", "00")}
    with pytest.raises(ValueError):
        L.write_lake(rows.drop("cursor"), root, "journal")
    (tmp_path / "lake" / "source=journal" / "_spark_metadata").mkdir()
    with pytest.raises(ValueError):
        L.write_lake(rows, root, "journal")


def test_read_lake_skips_torn_files(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    part = tmp_path / "source=cpu" / "date=2026-03-02" / "hour=03"
    part.mkdir(parents=True)
    table = pa.table({"host": ["h"], "boot_id": ["b"], "ts": pa.array([T0], pa.timestamp("us")), "cpu": ["all"],
                      **{c: [1] for c in ["user", "nice", "system", "idle", "iowait", "irq", "soft_irq", "steal"]}})
    pq.write_table(table, part / "a.parquet")
    (part / "b.parquet.tmp").write_bytes(b"torn")
    df = read_lake(spark, str(tmp_path), "cpu")
    assert [(r.hour, r.date) for r in df.collect()] == [("03", "2026-03-02")]


def test_scan_time_range_keeps_drifted_rows(spark):
    rows = spark.createDataFrame(
        [("a", 1, dt.datetime(2026, 3, 3, 1), "2026-03-02", "23"), ("a", 2, dt.datetime(2026, 3, 3, 7), "2026-03-03", "01")],
        "seqnum_id string, seqnum bigint, ts timestamp, date string, hour string",
    )
    start, end = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 3, 6, tzinfo=dt.timezone.utc)
    assert [r.seqnum for r in L.scan_time_range(rows, start, end).collect()] == [1]
    assert [r.seqnum for r in L.scan_time_range(rows, start, end, slack_hours=0).collect()] == []
    assert [r.seqnum for r in L.scan_time_range(rows, start, end, slack_hours=2).collect()] == [1]


def test_messages_of_numbers_beyond_64_bits_are_bytes(spark):
    # Multiples of 256 beyond the range, and one more than such a multiple.
    (r,) = parse_one(spark, '"MESSAGE":[104,1e30,105.9,18446744073709551721]')
    assert r.message == "h\0ii"


def test_template_masks_are_fast_on_long_hex_text(spark):
    from hostlake.operators.journal_reports import message_template

    texts = ["dev 3f2a9c up", "run deadbeef in 12 ms", "face 0123456789 ab1", "a1" * 9_500 + "g"]
    df = spark.createDataFrame([(t,) for t in texts], "m string").select(message_template("m").alias("t"))
    df.where("t is null").count()
    began = time.time()
    assert [r.t for r in df.collect()] == ["dev <hex> up", "run deadbeef in <num> ms", "face <num> <hex>", texts[3]]
    assert time.time() - began < 5
