"""Reports on patients that build on the window profiles.

All take readings with an `event_time`. Rows without a patient are one group, and repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch import schema as S
from pulsewatch.functions.rules import alert_status, count_label
from pulsewatch.functions.time import window_text
from pulsewatch.operators import windows as win


def at_rest() -> Column:
    """True for readings at rest whose rate is in the range of the device contract."""
    rate = F.col("heart_rate").between(S.MIN_VALID_BPM, S.MAX_VALID_BPM)
    return F.coalesce((F.col("activity") == S.REST) & rate, F.lit(False))


def resting_spread(readings: DataFrame) -> DataFrame:
    """Per patient, how much the heart rate spreads within the windows that hold two readings at rest or more."""
    windows = win.window_metrics(readings.where(at_rest())).where("sdhr IS NOT NULL")
    return windows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("rest_windows"),
        F.avg("sdhr").alias("average_sdhr"),
        F.max("sdhr").alias("highest_sdhr"),
    )


def profile_changes(readings: DataFrame) -> DataFrame:
    """Windows whose clinical profile would change if the readings got the labels of the current rules.

    Readings without a rate keep their label, since the rules can't judge them.
    """
    labelled = readings.select(
        win.window_column().alias("window"),
        "patient_id",
        F.col("alert_type").alias("stored"),
        F.coalesce(alert_status("heart_rate", "activity"), "alert_type").alias("current"),
    )
    names = {"low_alerts": S.LOW_ALERT, "high_alerts": S.HIGH_ALERT, "critical_alerts": S.CRITICAL_ALERT}
    counts = labelled.groupBy("window", "patient_id").agg(
        *(F.struct(*(count_label(label, by).alias(n) for n, label in names.items())).alias(by) for by in ("stored", "current"))
    )
    for by in ("stored", "current"):
        profiled = win.with_profile(counts.withColumns({n: F.col(f"{by}.{n}") for n in names}))
        counts = profiled.withColumnsRenamed({"total_alerts": f"{by}_alerts", "clinical_profile": f"{by}_profile"})
        counts = counts.drop(*names, "resting_alerts", "rest_alert_ratio")
    return counts.where("stored_profile <> current_profile").select(
        window_text("window.start").alias("window_start"),
        window_text("window.end").alias("window_end"),
        "patient_id",
        "stored_alerts",
        "current_alerts",
        "stored_profile",
        "current_profile",
    )


def day_report(readings: DataFrame) -> DataFrame:
    """Per patient and UTC date: resting rate and the last one before it, alerts, windows of suspected arrhythmia.

    A window belongs to a date if it lies wholly within it.
    """
    days = (
        readings.where("event_time IS NOT NULL")
        .groupBy("patient_id", F.to_date("event_time").alias("report_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(F.when(at_rest(), F.col("heart_rate"))).alias("resting_rate"),
            count_label(S.LOW_ALERT).alias("low_alerts"),
            count_label(S.HIGH_ALERT).alias("high_alerts"),
            count_label(S.CRITICAL_ALERT).alias("critical_alerts"),
        )
    )
    earlier = Window.partitionBy("patient_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("previous_resting_rate", F.last("resting_rate", ignorenulls=True).over(earlier))

    starts = F.to_date("window_start")
    suspected = (
        win.with_profile(win.window_metrics(readings))
        .where((F.col("clinical_profile") == S.ARRHYTHMIA_SUSPECTED))
        .where(starts == F.to_date(F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")))
        .groupBy(F.col("patient_id").alias("patient"), starts.alias("date"))
        .agg(F.count(F.lit(1)).alias("suspected_windows"))
    )
    same = F.col("patient_id").eqNullSafe(F.col("patient")) & (F.col("report_date") == F.col("date"))
    return days.join(suspected, same, "left").select(
        "patient_id",
        "report_date",
        "readings",
        "resting_rate",
        "previous_resting_rate",
        "low_alerts",
        "high_alerts",
        "critical_alerts",
        F.coalesce("suspected_windows", F.lit(0)).cast("long").alias("suspected_windows"),
    )
