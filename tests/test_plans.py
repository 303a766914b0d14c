"""Physical plan checks: one JSON parse, no Python, no shuffle in parsing, pruning in scans."""

import datetime as dt
import re

from hostlake import jobs
from hostlake.operators import cpu as C
from hostlake.operators import journal as J
from hostlake.operators import lake as L
from hostlake.schemas import JOURNAL_LINES, STAT_SNAPSHOTS
from hostlake.sources.lake import read_lake


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_journal_parse_runs_once_without_python_or_shuffle(spark, data_dir):
    raw = spark.read.schema(JOURNAL_LINES).parquet(f"{data_dir}/sf0.01/journal_lines.parquet")
    p = plan(J.parse_journal(raw))
    assert p.count("parseJson") == 1
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "Exchange" not in p


def test_journal_parse_looks_up_each_string_once(spark, data_dir):
    raw = spark.read.schema(JOURNAL_LINES).parquet(f"{data_dir}/sf0.01/journal_lines.parquet")
    length = "spark.sql.maxMetadataStringLength"
    spark.conf.set(length, "10000")
    p = plan(J.parse_journal(raw))
    spark.conf.unset(length)
    assert "$.MESSAGE" in p
    assert not [k for k in J.STRING_KEYS if f"$.{k}," in p]


def test_rejects_read_only_the_keys_of_the_gate(spark, data_dir):
    raw = spark.read.schema(JOURNAL_LINES).parquet(f"{data_dir}/sf0.01/journal_lines.parquet")
    length = "spark.sql.maxMetadataStringLength"
    spark.conf.set(length, "10000")
    plans = [plan(J.journal_rejects(raw)), plan(J.parse_failure_counts(raw))]
    spark.conf.unset(length)
    for p in plans:
        assert all(k in p for k in J.GATE_KEYS)
        assert not [k for k in J.PROMOTED_KEYS if k not in J.GATE_KEYS and k in p]


def test_cpu_parse_has_no_shuffle(spark, data_dir):
    snaps = spark.read.schema(STAT_SNAPSHOTS).parquet(f"{data_dir}/sf0.01/stat_snapshots.parquet")
    p = plan(C.parse_cpu(snaps))
    assert "Exchange" not in p and "PythonUDF" not in p


def test_first_landed_is_one_shuffle_on_the_key(spark, data_dir):
    p = plan(jobs.dedup_landed_journal(spark, f"{data_dir}/sf0.01"))
    assert p.count("Exchange hashpartitioning(seqnum_id") == 1


def test_cpu_usage_shares_one_shuffle(spark, data_dir):
    p = plan(jobs.cpu_usage(spark, f"{data_dir}/sf0.01"))
    assert p.count("Exchange hashpartitioning") == 1


def test_time_scan_prunes_partitions(spark, data_dir, tmp_path):
    rows = J.parse_journal(jobs.lines(spark, f"{data_dir}/sf0.01"), keep=J.POSITION)
    L.write_lake(rows, str(tmp_path), "journal")
    lake = read_lake(spark, str(tmp_path), "journal")
    start = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    q = L.scan_time_range(lake, start, start + dt.timedelta(hours=6), slack_hours=0)
    length = "spark.sql.maxMetadataStringLength"
    spark.conf.set(length, "10000")
    text = q._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset(length)
    assert re.search(r"PartitionFilters: \[[^\]]*date#\d+", text)
    assert "PushedFilters: [IsNotNull(ts)" in text
    full = rows.where((rows.ts >= start.replace(tzinfo=None)) & (rows.ts < (start + dt.timedelta(hours=6)).replace(tzinfo=None))).count()
    assert q.count() == full
