"""Merging sources into one tagged event table and routing it by a sink profile.

A profile is a set of (source, max_rows, max_age_ms) routes.  It is valid when
every limit is positive and no source text appears twice (exact text: case
and trailing white space count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.schemas import COUNTERS, JOURNAL_COLUMNS

EVENT_COLUMNS = [
    "source", "host", "ts", *[c for c in JOURNAL_COLUMNS if c != "ts"], "cpu", *COUNTERS,
]


def merge_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """Union of every frame tagged with its source name, by column name; a missing column is NULL.  Copies stay."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn("source", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    cols = [c for c in EVENT_COLUMNS if c in out.columns] + [c for c in out.columns if c not in EVENT_COLUMNS]
    return out.select(*cols)


def route_profile_check(routes: DataFrame) -> DataFrame:
    """Per profile: its routes, valid, and the reason (non_positive_limit before duplicate_source)."""
    agg = routes.groupBy("profile").agg(
        F.count(F.lit(1)).alias("sources"),
        F.count_if((F.col("max_rows") <= 0) | (F.col("max_age_ms") <= 0)).alias("_bad"),
        F.countDistinct("source").alias("_distinct"),
    )
    reason = F.when(F.col("_bad") > 0, F.lit("non_positive_limit")).when(
        F.col("_distinct") < F.col("sources"), F.lit("duplicate_source")
    )
    return agg.select("profile", "sources", reason.isNull().alias("valid"), reason.alias("reason"))


class InvalidProfile(ValueError):
    """A route profile that is missing, has a non-positive limit or lists a source twice."""


def profile_routes(routes: DataFrame, profile: str) -> list[dict]:
    """The routes of ``profile`` after validation; raises ``InvalidProfile``.

    A profile is a handful of configuration rows, so it is brought to the
    driver to drive the per-source jobs.
    """
    rows = [r.asDict() for r in routes.where(F.col("profile") == profile).collect()]
    if not rows:
        raise InvalidProfile(f"profile {profile!r} has no routes")
    bad = [r for r in rows if r["max_rows"] is None or r["max_age_ms"] is None or r["max_rows"] <= 0 or r["max_age_ms"] <= 0]
    if bad:
        raise InvalidProfile(f"profile {profile!r} has a non-positive limit for {bad[0]['source']!r}")
    seen = set()
    for r in rows:
        if r["source"] in seen:
            raise InvalidProfile(f"profile {profile!r} lists source {r['source']!r} twice")
        seen.add(r["source"])
    return rows


def route_by_source(events: DataFrame, routes: DataFrame, profile: str = "default") -> tuple[dict[str, DataFrame], DataFrame]:
    """Split events by registered source and report every event source.

    Returns (routed frames by source, report of source, registered, rows).
    Unregistered sources are dropped from the routed output and show as
    ``registered = false`` in the report.
    """
    registered = [r["source"] for r in profile_routes(routes, profile)]
    routed = {s: events.where(F.col("source") == s) for s in registered}
    report = events.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    report = report.select("source", F.col("source").isin(registered).alias("registered"), "rows")
    return routed, report
