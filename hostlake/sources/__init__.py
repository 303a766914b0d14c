"""Readers for landed journal lines, landed CPU snapshots and the stored lakes."""

from hostlake.sources.landing import read_cpu_snapshots, read_journal, read_journal_files, read_journal_text
from hostlake.sources.lake import read_lake, read_lake_cpu, read_lake_journal, stored_only, lake_file_names

__all__ = [
    "read_journal",
    "read_journal_files",
    "read_journal_text",
    "read_cpu_snapshots",
    "read_lake",
    "read_lake_journal",
    "read_lake_cpu",
    "stored_only",
    "lake_file_names",
]
