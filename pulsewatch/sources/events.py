"""Stand-in readings derived from a generic event log.

Each event becomes one reading: its user is the patient, its value sets the
heart rate and its type the activity. Thirty days of events are compressed
into one hour so that five-minute windows hold several readings each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions.rules import alert_status

# Start of the event log (2024-01-01T00:00:00Z) and the time compression factor.
EPOCH_ORIGIN = 1704067200
TIME_COMPRESSION = 720
# Offset added to the floored event value to give a heart rate.
RATE_OFFSET = 40
# Event type -> activity.
ACTIVITY_OF_EVENT = {
    "click": "walking",
    "purchase": "running",
    "signup": "sleeping",
    "view": "rest",
    "error": "rest",
}


def events_to_readings(events: DataFrame) -> DataFrame:
    """Map events (event_id, ts, user_id, event_type, value) to labelled readings."""
    # ts is a wall-clock timestamp read as UTC; count whole seconds since the epoch.
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    seconds = F.floor(micros / F.lit(1_000_000))
    compressed = F.lit(EPOCH_ORIGIN) + F.floor((seconds - F.lit(EPOCH_ORIGIN)) / F.lit(TIME_COMPRESSION))
    user = F.when(F.col("user_id").isNotNull(), F.format_string("%04d", F.col("user_id") + 1))
    activity = F.lit(None).cast("string")
    for event, act in ACTIVITY_OF_EVENT.items():
        activity = F.when(F.col("event_type") == F.lit(event), F.lit(act)).otherwise(activity)
    readings = events.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("p"), user).alias("patient_id"),
        F.concat(F.lit("d"), user).alias("device_id"),
        F.date_format(F.timestamp_seconds(compressed), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        F.try_add(F.floor("value").try_cast("int"), F.lit(RATE_OFFSET)).alias("heart_rate"),
        activity.alias("activity"),
    )
    return readings.withColumn("alert_type", alert_status("heart_rate", "activity"))
