"""Readers: stored tables, NDJSON batch files and landing folders."""
