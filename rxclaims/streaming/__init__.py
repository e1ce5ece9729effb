"""Incremental jobs: claim files taken in as they arrive (Structured Streaming)."""
