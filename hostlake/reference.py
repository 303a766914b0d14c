"""Reference SQL for DuckDB over the input tables, one ``.sql`` file per query it can state.

The files sit beside the operators they check (``hostlake/operators/*.sql``);
each reads the input tables as views named after them (``lake_journal``,
``stat_snapshots``, ...).  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file beside the operators."""
    out = {}
    for item in resources.files("hostlake.operators").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
