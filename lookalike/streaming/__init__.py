"""Structured Streaming jobs that keep clean tables and aggregates current as rows arrive."""
