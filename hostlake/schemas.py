"""Fixed schemas of the landed inputs, the typed tables and the lakes."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "timestamp": TimestampType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


JOURNAL_LINES = _schema(
    "file_path string, line_no int, host string, landed_at timestamp, line string"
)

STAT_SNAPSHOTS = _schema(
    "host string, boot_id string, ts timestamp, body string, landed_at timestamp"
)

# The 16 typed journal columns in stored order.
JOURNAL_COLUMNS = [
    "cursor", "monotonic_ts", "ts", "seqnum", "seqnum_id", "message", "priority",
    "syslog_facility", "syslog_identifier", "systemd_unit", "pid", "uid", "comm",
    "boot_id", "transport", "fields",
]

JOURNAL_TABLE = _schema(
    "cursor string, monotonic_ts bigint, ts timestamp, seqnum bigint, seqnum_id string, "
    "message string, priority bigint, syslog_facility bigint, syslog_identifier string, "
    "systemd_unit string, pid bigint, uid bigint, comm string, boot_id string, "
    "transport string, fields string"
)

# Optional journal columns (everything but the five gate keys and fields).
JOURNAL_OPTIONAL = [
    "message", "priority", "syslog_facility", "syslog_identifier", "systemd_unit",
    "pid", "uid", "comm", "boot_id", "transport",
]

COUNTERS = ["user", "nice", "system", "idle", "iowait", "irq", "soft_irq", "steal"]

CPU_TABLE = _schema(
    "host string, boot_id string, ts timestamp, cpu string, user bigint, nice bigint, "
    "system bigint, idle bigint, iowait bigint, irq bigint, soft_irq bigint, steal bigint"
)

LAKE_JOURNAL = _schema(
    "cursor string, monotonic_ts bigint, ts timestamp, seqnum bigint, seqnum_id string, "
    "message string, priority bigint, syslog_facility bigint, syslog_identifier string, "
    "systemd_unit string, pid bigint, uid bigint, comm string, boot_id string, "
    "transport string, fields string, host string, date string, hour string, file_name string"
)

# The agent writes CPU sampling times as nanoseconds without a unit tag.
LAKE_CPU_RAW = _schema(
    "host string, boot_id string, ts bigint, cpu string, user bigint, nice bigint, "
    "system bigint, idle bigint, iowait bigint, irq bigint, soft_irq bigint, steal bigint, "
    "date string, hour string, file_name string"
)

CURSOR_SAVES = _schema("host string, saved_at timestamp, cursor string")

SINK_ROUTES = _schema("profile string, source string, max_rows bigint, max_age_ms bigint")

# What write_lake stores for the journal: the landed position, the host and the 16 typed columns.
JOURNAL_WRITTEN = StructType(list(_schema("file_path string, line_no int, host string").fields) + list(JOURNAL_TABLE.fields))
