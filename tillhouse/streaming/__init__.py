"""Structured Streaming jobs that ingest feed rows as they arrive."""
