"""Structured Streaming versions of the ingest and list jobs."""
