"""What the monitoring stream's watermark did to stored data: late readings, and whose they are.

Micro-batches are the epoch-aligned trigger intervals of commit time, as in the live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.operators import replay as rp
from pulsewatch.operators import windows as win
from pulsewatch.session import configure
from pulsewatch.sources.tables import read_table

TRIGGER_SECONDS = 15


def _stored_readings(spark: SparkSession, root: str, trigger_seconds: int) -> DataFrame:
    readings = read_table(
        configure(spark),
        root,
        "readings",
        ("file_name", "committed_at", "patient_id", "timestamp", "heart_rate", "alert_type"),
    )
    return rp.with_micro_batch(win.with_event_time(readings), "committed_at", trigger_seconds)


def late_window_drops(spark: SparkSession, root: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Stored readings the monitoring stream treats as late, and how many windows each misses."""
    rows = _stored_readings(spark, root, trigger_seconds)
    return rp.late_readings(rows).select(
        "file_name", "committed_at", "patient_id", "event_time", "watermark", "windows_dropped"
    )


def patient_late_readings(spark: SparkSession, root: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Per patient: readings the monitoring stream turned away, and how far the watermark ran ahead.

    The watermark is shared by all patients, so a device whose clock runs
    ahead, or a busy patient, can close other patients' windows. For each
    patient: timed readings, readings that missed at least one window, readings
    that missed all of them, the latest event time, and the final watermark's
    distance past it in seconds (positive: new readings would be late).
    """
    rows = _stored_readings(spark, root, trigger_seconds)
    closing = rp.final_watermark(rows).first()["watermark"]
    marked = rp.with_windows_dropped(rows)
    per_patient = marked.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("windows_dropped") > 0).alias("late_readings"),
        F.count_if(F.col("windows_dropped") == 30).alias("dropped_readings"),
        F.max("event_time").alias("latest_event_time"),
    )
    lead = (F.unix_micros(F.lit(closing).cast("timestamp")) - F.unix_micros("latest_event_time")) / F.lit(1e6)
    return per_patient.withColumn("watermark_lead_s", lead)


def trigger_activity(spark: SparkSession, root: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Per micro-batch of the monitoring stream: rows read, windows changed and windows closed.

    The changed windows are what the console prints, the closed ones what the summary sink appends.
    """
    activity = rp.trigger_activity(_stored_readings(spark, root, trigger_seconds))
    start = F.timestamp_seconds(F.col("micro_batch") * trigger_seconds)
    return activity.select(start.alias("batch_start"), "rows_read", "windows_changed", "windows_closed")
