"""Structured Streaming versions of the ingest, resolution and example jobs."""
