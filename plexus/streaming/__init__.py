"""Incremental processing: Structured Streaming queries and batch upserts."""
