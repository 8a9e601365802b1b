"""Copies of stored readings, which repeated deliveries leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch import schema as S
from pulsewatch.functions.time import parse_event_time


def without_copies(readings: DataFrame) -> DataFrame:
    """Each reading once, with the file that had it first and how many `copies` there were.

    Rows are copies if all six fields are equal, NULL like NULL. Without a device, or a time to the
    minute at least, different readings can look alike: such rows all stay, as one copy each.
    """
    timed = parse_event_time("timestamp").isNotNull() & F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2}[T ]")
    comparable = F.coalesce(F.col("device_id").isNotNull() & timed, F.lit(False))
    once = (
        readings.where(comparable)
        .groupBy(*S.READING_FIELDS)
        .agg(F.min(F.struct("committed_at", "file_name")).alias("at"), F.count(F.lit(1)).alias("copies"))
        .select(*S.READING_FIELDS, "at.file_name", "at.committed_at", "copies")
    )
    others = readings.where(~comparable).select(
        *S.READING_FIELDS, "file_name", "committed_at", F.lit(1).cast("long").alias("copies")
    )
    return once.unionByName(others)
