"""Structured Streaming jobs: incremental marts and exactly-once raw ingestion."""
