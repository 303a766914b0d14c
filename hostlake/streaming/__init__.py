"""Structured Streaming jobs: continuous ingest and stateful journal and CPU aggregates."""
