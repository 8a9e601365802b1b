"""Schemas, labels and default parameters shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The six fields of a stored (enriched) reading, read with a fixed schema.
READING_FIELDS = ("patient_id", "device_id", "timestamp", "heart_rate", "activity", "alert_type")

READING_SCHEMA = StructType(
    [
        StructField("patient_id", StringType(), True),
        StructField("device_id", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField("heart_rate", IntegerType(), True),
        StructField("activity", StringType(), True),
        StructField("alert_type", StringType(), True),
    ]
)

# A delivery as the listener lands it: id, arrival time and the raw body.
DELIVERY_SCHEMA = "delivery_id BIGINT, received_at TIMESTAMP, body STRING"

# Alert labels, in severity order.
NORMAL = "normal"
LOW_ALERT = "low_alert"
HIGH_ALERT = "high_alert"
CRITICAL_ALERT = "critical_alert"
ALERT_LABELS = (NORMAL, LOW_ALERT, HIGH_ALERT, CRITICAL_ALERT)

# Activities a device may report.
ACTIVITIES = ("rest", "walking", "running", "sleeping")
REST = "rest"

# Clinical profiles of a window.
STABLE = "STABLE"
ARRHYTHMIA_SUSPECTED = "ARRHYTHMIA SUSPECTED"
PHYSIOLOGICAL_EXERTION = "PHYSIOLOGICAL EXERTION"

# Classification thresholds in bpm: below LOW is low_alert, HIGH and above is high.
LOW_BPM = 50
HIGH_BPM = 110
# Accepted heart-rate range of the device contract, inclusive.
MIN_VALID_BPM = 30
MAX_VALID_BPM = 250

# Profile cutoff: a rest-alert share strictly above it suspects arrhythmia.
REST_RATIO_CUTOFF = 0.5

# Windowing of the monitoring job.
WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "10 seconds"
WATERMARK_DELAY = "10 minutes"
TRIGGER_INTERVAL = "15 seconds"

# Ingest flushes a batch file after this many seconds of arrivals or records.
FLUSH_SECONDS = 10
FLUSH_RECORDS = 20

# The warning line ingest writes for every non-normal reading; the four
# placeholders are patient, heart rate, status and activity.
ALERT_MESSAGE_TEMPLATE = "[DEMO ALERT] Paziente: {} | Battito: {} | Stato: {} | Attività: {}"
ALERT_LEVEL = "WARN"
