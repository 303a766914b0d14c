"""Journal records: gate, typing, quarantine, cursors and de-duplication.

Every operator takes landed lines (``file_path, line_no, host, landed_at,
line`` or any superset) and works the same on batch and streaming frames.

The JSON of a line is parsed once: the VARIANT is produced by one-element
generators, which Catalyst cannot inline into later filters, so the gate, the
typed columns and the reject reason all read the same parsed value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.functions import cursor_seq, cursor_sid, decode_message, strict_int64, with_single_object, with_strings
from hostlake.schemas import JOURNAL_COLUMNS

# The five keys every record must carry, in the order the gate checks them.
GATE_KEYS = ["__REALTIME_TIMESTAMP", "__MONOTONIC_TIMESTAMP", "__SEQNUM", "__SEQNUM_ID", "__CURSOR"]

# The fifteen promoted keys: the gate keys and the ten optional typed columns.
PROMOTED_KEYS = [
    "__REALTIME_TIMESTAMP", "__MONOTONIC_TIMESTAMP", "__CURSOR", "__SEQNUM", "__SEQNUM_ID",
    "MESSAGE", "PRIORITY", "SYSLOG_FACILITY", "SYSLOG_IDENTIFIER", "_SYSTEMD_UNIT",
    "_PID", "_UID", "_COMM", "_BOOT_ID", "_TRANSPORT",
]

# Reject reasons, in gate order.
REASONS = ["malformed_json", "bad_realtime", "bad_monotonic", "bad_seqnum", "bad_seqnum_id", "bad_cursor"]

POSITION = ["file_path", "line_no", "host"]


#: Keys whose value counts only when it is a JSON string: all promoted ones but the message.
STRING_KEYS = [k for k in PROMOTED_KEYS if k != "MESSAGE"]


def typed_columns(v: Column, s: Column) -> dict[str, Column]:
    """The sixteen journal columns of a parsed record ``v`` with the strings ``s``, by name."""
    return {
        "cursor": s["__CURSOR"],
        "monotonic_ts": strict_int64(s["__MONOTONIC_TIMESTAMP"]),
        "ts": F.timestamp_micros(strict_int64(s["__REALTIME_TIMESTAMP"])),
        "seqnum": strict_int64(s["__SEQNUM"]),
        "seqnum_id": s["__SEQNUM_ID"],
        "message": decode_message(F.variant_get(v, "$.MESSAGE", "variant")),
        "priority": strict_int64(s["PRIORITY"]),
        "syslog_facility": strict_int64(s["SYSLOG_FACILITY"]),
        "syslog_identifier": s["SYSLOG_IDENTIFIER"],
        "systemd_unit": s["_SYSTEMD_UNIT"],
        "pid": strict_int64(s["_PID"]),
        "uid": strict_int64(s["_UID"]),
        "comm": s["_COMM"],
        "boot_id": s["_BOOT_ID"],
        "transport": s["_TRANSPORT"],
        "fields": residual_json(v),
    }


def residual_json(v: Column) -> Column:
    """JSON object text of every key outside the fifteen promoted ones; ``{}`` when none is left."""
    entries = F.try_variant_get(v, "$", "map<string,variant>")
    return F.to_json(F.map_filter(entries, lambda k, _: ~k.isin(PROMOTED_KEYS)))


def is_blank(line: Column) -> Column:
    """Empty or white-space-only lines: not records, counted nowhere."""
    return line.rlike(r"\A\s*\z")


def classify(raw: DataFrame, keys: list[str] = STRING_KEYS) -> DataFrame:
    """Landed lines plus ``_v`` (the record, NULL unless exactly one JSON object), ``_s`` (its strings under
    ``keys``, which hold at least those of the gate), ``blank`` and ``reason`` (NULL for accepted lines and
    blank lines)."""
    parsed = with_strings(with_single_object(raw), keys)
    v, s = F.col("_v"), F.col("_s")
    gate = [*[strict_int64(s[k]) for k in GATE_KEYS[:3]], *[s[k] for k in GATE_KEYS[3:]]]
    blank = is_blank(F.col("line"))
    reason = F.when(blank, F.lit(None).cast("string")).when(v.isNull(), F.lit("malformed_json"))
    for value, name in zip(gate, REASONS[1:]):
        reason = reason.when(value.isNull(), F.lit(name))
    return parsed.withColumn("blank", blank).withColumn("reason", reason)


def parse_journal(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed 16-column journal rows of the lines that pass the required-field gate.

    ``keep`` lists input columns carried in front of the typed ones; by default
    every input column except ``line``.  Repeated lines give repeated rows.
    """
    keep = keep if keep is not None else [c for c in raw.columns if c != "line"]
    c = classify(raw).where(F.col("reason").isNull() & ~F.col("blank"))
    typed = typed_columns(F.col("_v"), F.col("_s"))
    return c.select(*keep, *[typed[name].alias(name) for name in JOURNAL_COLUMNS])


def journal_rejects(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-blank lines the gate refuses, with the first failing reason and the raw line."""
    keep = keep if keep is not None else [c for c in POSITION if c in raw.columns]
    c = classify(raw, GATE_KEYS).where(F.col("reason").isNotNull())
    return c.select(*keep, "reason", "line")


def _objects(raw: DataFrame) -> DataFrame:
    parsed = with_single_object(raw)
    return parsed.where(F.col("_v").isNotNull())


def decode_messages(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """MESSAGE of every line that is one JSON object (gate not applied), decoded to valid UTF-8."""
    keep = keep if keep is not None else [c for c in ("file_path", "line_no") if c in raw.columns]
    o = _objects(raw)
    return o.select(*keep, decode_message(F.variant_get(F.col("_v"), "$.MESSAGE", "variant")).alias("message"))


def residual_fields(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Residual keys of every line that is one JSON object, as one JSON object text."""
    keep = keep if keep is not None else [c for c in ("file_path", "line_no") if c in raw.columns]
    o = _objects(raw)
    return o.select(*keep, residual_json(F.col("_v")).alias("fields"))


def parse_failure_counts(raw: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group (default per host) of non-blank lines: lines, accepted, gate_failures,
    malformed and warnings (one per 100 gate failures).  Copies count each time."""
    by = by or ["host"]
    c = classify(raw, GATE_KEYS).where(~F.col("blank"))
    reason = F.col("reason")
    counts = c.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason.isNotNull() & (reason != "malformed_json")).alias("gate_failures"),
        F.count_if(reason == "malformed_json").alias("malformed"),
    )
    return counts.withColumn("warnings", F.floor(F.col("gate_failures") / 100).cast("bigint"))


def failure_counts_from_outputs(accepted: DataFrame, rejects: DataFrame, by: list[str] | None = None) -> DataFrame:
    """parse_failure_counts rebuilt from written rows and written rejects, without reparsing."""
    by = by or ["host"]
    a = accepted.groupBy(*by).agg(F.count(F.lit(1)).alias("accepted"))
    r = rejects.groupBy(*by).agg(
        F.count_if(F.col("reason") != "malformed_json").alias("gate_failures"),
        F.count_if(F.col("reason") == "malformed_json").alias("malformed"),
    )
    j = a.join(r, on=by, how="full")
    out = j.select(
        *by,
        F.coalesce("accepted", F.lit(0)).alias("accepted"),
        F.coalesce("gate_failures", F.lit(0)).alias("gate_failures"),
        F.coalesce("malformed", F.lit(0)).alias("malformed"),
    )
    out = out.withColumn("lines", F.col("accepted") + F.col("gate_failures") + F.col("malformed"))
    out = out.withColumn("warnings", F.floor(F.col("gate_failures") / 100).cast("bigint"))
    return out.select(*by, "lines", "accepted", "gate_failures", "malformed", "warnings")


def highest_with_cursor(seqnum: Column, cursor: Column) -> Column:
    """Aggregate giving struct(seqnum, cursor) of the highest seqnum, smallest cursor on a tie.

    ``~seqnum`` (bitwise not) reverses the order without overflow, so one
    ``min`` over a struct does both orderings and stays a partial aggregate.
    """
    return F.min(F.struct(F.bitwise_not(seqnum).alias("k"), cursor.alias("cursor")))


def latest_cursors(journal: DataFrame) -> DataFrame:
    """Resume position per journal: highest stored seqnum, its cursor, and the journal's row count."""
    agg = journal.groupBy("seqnum_id").agg(
        highest_with_cursor(F.col("seqnum"), F.col("cursor")).alias("_top"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "seqnum_id",
        F.bitwise_not(F.col("_top.k")).alias("last_seqnum"),
        F.col("_top.cursor").alias("cursor"),
        "rows",
    )


def saved_positions(saves: DataFrame) -> DataFrame:
    """Usable saved cursors read as (cursor_sid, cursor_seq); unreadable ones are dropped."""
    read = saves.select("*", cursor_sid(F.col("cursor")).alias("cursor_sid"), cursor_seq(F.col("cursor")).alias("cursor_seq"))
    return read.where(F.col("cursor_sid").isNotNull() & F.col("cursor_seq").isNotNull())


def resume_positions(saves: DataFrame) -> DataFrame:
    """One position per seqnum id: the highest saved seqnum from any host."""
    return saved_positions(saves).groupBy(F.col("cursor_sid").alias("seqnum_id")).agg(
        F.max("cursor_seq").alias("position")
    )


def resume_after_cursor(journal: DataFrame, saves: DataFrame, since: Column | None = None) -> DataFrame:
    """Records strictly after their journal's saved position; journals without one keep every record.

    The position table has one row per journal, so the join is usually
    broadcast by the runtime size check; past the threshold it is a sort-merge
    join on ``seqnum_id``.  ``since`` optionally drops records of journals that
    have no position and are older than that time.
    """
    pos = resume_positions(saves)
    j = journal.join(pos, on="seqnum_id", how="left")
    keep = F.col("position").isNull() | (F.col("seqnum") > F.col("position"))
    if since is not None:
        keep = (F.col("position").isNotNull() & (F.col("seqnum") > F.col("position"))) | (
            F.col("position").isNull() & (F.col("ts") >= since)
        )
    return j.where(keep).drop("position")


def first_landed(journal: DataFrame, columns: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per (seqnum_id, seqnum): ``columns`` of the first landed copy, plus ``copies``.

    The first copy has the smallest ``order`` (default landed_at, file_path,
    line_no).  It is a single ``min`` over a struct led by the order columns,
    one shuffle on the record key; the key is nearly unique, so no group is hot.
    """
    order = order or ["landed_at", "file_path", "line_no"]
    carried = [c for c in columns if c not in ("seqnum_id", "seqnum")]
    first = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in carried if c not in order]))
    agg = journal.groupBy("seqnum_id", "seqnum").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    out = []
    for c in columns:
        if c in ("seqnum_id", "seqnum"):
            out.append(F.col(c))
        elif c in order:
            out.append(F.col(f"_first._o{order.index(c)}").alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return agg.select(*out, "copies")


def dedup_landed_journal(raw: DataFrame) -> DataFrame:
    """Accepted landed records without replayed copies, keeping the first landed copy of each key."""
    parsed = parse_journal(raw, keep=["file_path", "line_no", "host", "landed_at"])
    cols = ["file_path", "line_no", "host", "landed_at", *JOURNAL_COLUMNS]
    d = first_landed(parsed, cols)
    return d.select("file_path", "line_no", "host", "landed_at", "copies", *JOURNAL_COLUMNS)


def journal_records(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted records, one per (seqnum_id, seqnum) as first landed, with only ``columns`` carried."""
    need = [c for c in columns if c not in ("seqnum_id", "seqnum")]
    parsed = parse_journal(raw, keep=[c for c in ("file_path", "line_no", "host", "landed_at") if c in raw.columns])
    return first_landed(parsed.select("seqnum_id", "seqnum", "landed_at", "file_path", "line_no", *[c for c in need if c not in ("landed_at", "file_path", "line_no")]),
                        ["seqnum_id", "seqnum", *need])


def cursor_consistency(journal: DataFrame) -> DataFrame:
    """Accepted records whose cursor's ``s=`` or ``i=`` field disagrees with their own seqnum id or seqnum."""
    read = journal.select(
        "*", cursor_sid(F.col("cursor")).alias("cursor_sid"), cursor_seq(F.col("cursor")).alias("cursor_seq")
    )
    bad = (
        F.col("cursor_sid").isNull()
        | (F.col("cursor_sid") != F.col("seqnum_id"))
        | F.col("cursor_seq").isNull()
        | (F.col("cursor_seq") != F.col("seqnum"))
    )
    return read.where(bad)
