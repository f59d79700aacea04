"""Incremental jobs: Structured Streaming readers and a keyed feature store."""
