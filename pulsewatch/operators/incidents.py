"""Incidents: alert readings of a patient that follow each other without a long pause.

Readings of one aligned interval as long as the pause can't lie further apart than it, so each interval is
aggregated first, without a sort. Only these few rows of a patient are then put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch import schema as S
from pulsewatch.functions.rules import count_label
from pulsewatch.functions.time import interval_index

#: Longest pause within an incident: the length of the monitoring window.
PAUSE_SECONDS = 300


def alert_incidents(readings: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per incident, from readings with an `event_time`; those without one are left out.

    An alert opens a new incident if the patient's last one is more than `pause_seconds` back. Readings
    with any other label don't matter. Rows without a patient are one group; repeated rows count each time.
    """
    labels = {"low_alerts": S.LOW_ALERT, "high_alerts": S.HIGH_ALERT, "critical_alerts": S.CRITICAL_ALERT}
    pieces = (
        readings.where(F.col("event_time").isNotNull() & F.col("alert_type").isin(*labels.values()))
        .groupBy("patient_id", interval_index("event_time", pause_seconds).alias("interval"))
        .agg(
            F.min("event_time").alias("incident_start"),
            F.max("event_time").alias("incident_end"),
            *(count_label(label).alias(name) for name, label in labels.items()),
            F.min("heart_rate").alias("min_heart_rate"),
            F.max("heart_rate").alias("max_heart_rate"),
        )
    )
    order = Window.partitionBy("patient_id").orderBy("interval")
    pause = F.unix_micros("incident_start") - F.unix_micros(F.lag("incident_end").over(order))
    opens = F.coalesce(pause > pause_seconds * 1_000_000, F.lit(True))
    return (
        pieces.withColumn("opens", opens.cast("int"))
        .withColumn("incident", F.sum("opens").over(order))
        .groupBy("patient_id", "incident")
        .agg(
            F.min("incident_start").alias("incident_start"),
            F.max("incident_end").alias("incident_end"),
            *(F.sum(name).alias(name) for name in labels),
            F.min("min_heart_rate").alias("min_heart_rate"),
            F.max("max_heart_rate").alias("max_heart_rate"),
        )
        .drop("incident")
    )
