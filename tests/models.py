"""Plain-Python models of the journal and CPU rules, used as brute-force references."""

from __future__ import annotations

import json
import re

INT64 = re.compile(r"[+-]?[0-9]+")
PROMOTED = {
    "__REALTIME_TIMESTAMP", "__MONOTONIC_TIMESTAMP", "__CURSOR", "__SEQNUM", "__SEQNUM_ID",
    "MESSAGE", "PRIORITY", "SYSLOG_FACILITY", "SYSLOG_IDENTIFIER", "_SYSTEMD_UNIT",
    "_PID", "_UID", "_COMM", "_BOOT_ID", "_TRANSPORT",
}


def _no_constants(name):
    raise ValueError(name)


def load_object(line: str):
    """The record when the line is exactly one JSON object, else None. Last duplicate key wins."""
    try:
        value = json.loads(line, object_pairs_hook=dict, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def strict_int(value):
    if not isinstance(value, str) or not INT64.fullmatch(value):
        return None
    n = int(value)
    return n if -(1 << 63) <= n < (1 << 63) else None


def string(value):
    return value if isinstance(value, str) else None


def valid_utf8_runs(data: bytes) -> str:
    """Bytes to text where each maximal run of invalid UTF-8 becomes one U+FFFD."""
    text = data.decode("utf-8", errors="surrogateescape")
    return re.sub("[\udc80-\udcff]+", "�", text)


def message(value):
    if isinstance(value, str):
        return value
    if isinstance(value, list):
        if all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in value):
            return valid_utf8_runs(bytes(int(x) % 256 for x in value))
    return None


def blank(line: str) -> bool:
    return line.strip(" \t\n\r\x0b\x0c") == ""


def classify(line: str):
    """(reason or None, record or None); reason is None for accepted and blank lines."""
    if blank(line):
        return None, None
    rec = load_object(line)
    if rec is None:
        return "malformed_json", None
    checks = [
        ("bad_realtime", strict_int(rec.get("__REALTIME_TIMESTAMP"))),
        ("bad_monotonic", strict_int(rec.get("__MONOTONIC_TIMESTAMP"))),
        ("bad_seqnum", strict_int(rec.get("__SEQNUM"))),
        ("bad_seqnum_id", string(rec.get("__SEQNUM_ID"))),
        ("bad_cursor", string(rec.get("__CURSOR"))),
    ]
    for reason, value in checks:
        if value is None:
            return reason, rec
    return None, rec


def typed(rec: dict) -> dict:
    return {
        "cursor": rec["__CURSOR"],
        "monotonic_ts": strict_int(rec["__MONOTONIC_TIMESTAMP"]),
        "ts_us": strict_int(rec["__REALTIME_TIMESTAMP"]),
        "seqnum": strict_int(rec["__SEQNUM"]),
        "seqnum_id": rec["__SEQNUM_ID"],
        "message": message(rec.get("MESSAGE")),
        "priority": strict_int(rec.get("PRIORITY")),
        "syslog_facility": strict_int(rec.get("SYSLOG_FACILITY")),
        "syslog_identifier": string(rec.get("SYSLOG_IDENTIFIER")),
        "systemd_unit": string(rec.get("_SYSTEMD_UNIT")),
        "pid": strict_int(rec.get("_PID")),
        "uid": strict_int(rec.get("_UID")),
        "comm": string(rec.get("_COMM")),
        "boot_id": string(rec.get("_BOOT_ID")),
        "transport": string(rec.get("_TRANSPORT")),
        "fields": {k: v for k, v in rec.items() if k not in PROMOTED},
    }


def cpu_parse(body):
    """(reason or None, rows) for one /proc/stat body; rows are (cpu, 8 counters)."""
    if body is None:
        return "read_error", []
    lines = [ln for ln in body.split("\n") if ln.startswith("cpu")]
    if not lines:
        return "no_cpu_lines", []
    rows = []
    for ln in lines:
        toks = [t for t in re.split(r"[ \t\r]+", ln) if t]
        if len(toks) < 9:
            return "too_few_fields", []
        vals = [strict_int(t) for t in toks[1:9]]
        if any(v is None for v in vals):
            return "bad_counter", []
        label = toks[0]
        rows.append(("all" if label == "cpu" else label[3:], *vals))
    return None, rows
