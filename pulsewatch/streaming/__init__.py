"""Structured Streaming jobs: the live forms of ingest and monitoring.

Each job reads a folder as a stream, applies the same operators as the batch
jobs, and keeps its progress (and any aggregation state) in a checkpoint, so
a stopped job resumes where it left off. ``available_now=True`` processes what
is there and stops, for backfills and tests; otherwise the job triggers at a
fixed interval.
"""
