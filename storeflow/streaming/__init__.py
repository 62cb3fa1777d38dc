"""Structured Streaming versions of the ingest and posting jobs."""
