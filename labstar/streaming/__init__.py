"""Structured Streaming forms of the ingest and the request-log metrics."""
