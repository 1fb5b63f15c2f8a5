"""Incremental consumers of the raw tables, run as batch jobs or Structured Streaming queries."""
