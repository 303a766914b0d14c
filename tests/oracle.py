"""Run reference SQL in DuckDB and compare its rows with a Spark DataFrame's."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

TABLES = ["journal_lines", "stat_snapshots", "lake_journal", "lake_cpu", "cursor_saves", "sink_routes"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - EPOCH
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def duckdb_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df: DataFrame, cols: list[str]) -> Counter:
    exprs = []
    for f in df.select(*cols).schema.fields:
        if isinstance(f.dataType, TimestampType):
            exprs.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, DateType):
            exprs.append(F.col(f.name).cast("string").alias(f.name))
        else:
            exprs.append(F.col(f.name))
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    out = Counter()
    for r in df.select(*exprs).collect():
        out[tuple(("ts", v) if (c in ts_cols and v is not None) else _norm(v) for c, v in zip(cols, r))] += 1
    return out
