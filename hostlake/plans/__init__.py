"""End-to-end batch jobs: ingest, incremental resume, merges and cursor tables."""
