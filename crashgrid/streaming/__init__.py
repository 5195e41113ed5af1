"""Structured Streaming versions of the ingest and the weather risk report."""
