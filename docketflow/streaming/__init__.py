"""Structured Streaming jobs: stream ingestion and the latest-state table."""
