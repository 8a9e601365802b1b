"""Per-patient sliding-window metrics and the clinical profile.

The window is Spark's own ``window`` expression: each reading is expanded to
the windows that hold it (size / slide of them) and a partially aggregated
hash aggregate on (window, patient) follows. Overlapping windows outnumber the
readings many times, so stored readings are shuffled before they are expanded,
by patient and hour; only those near the end of an hour are sent twice. A
stream's windows, and windows that don't overlap, are shuffled as partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch import schema as S
from pulsewatch.functions.rules import clinical_profile, count_label, rest_alert_ratio
from pulsewatch.functions.time import parse_event_time, window_text

METRIC_COLUMNS = (
    "window_start",
    "window_end",
    "patient_id",
    "average_heart_rate",
    "min_heart_rate",
    "max_heart_rate",
    "total_readings",
    "sdhr",
    "low_alerts",
    "high_alerts",
    "critical_alerts",
)

PROFILE_COLUMNS = (
    "window_start",
    "window_end",
    "patient_id",
    "average_heart_rate",
    "sdhr",
    "total_readings",
    "total_alerts",
    "clinical_profile",
)


def with_event_time(df: DataFrame, text_col: str = "timestamp", out_col: str = "event_time") -> DataFrame:
    """Add the parsed event time (NULL when the device clock text is unreadable)."""
    return df.withColumn(out_col, parse_event_time(text_col))


def metric_aggregates() -> list[Column]:
    """Statistics and alert counts of a group of readings, in one pass."""
    hr = F.col("heart_rate")
    return [
        F.avg(hr).alias("average_heart_rate"),
        F.min(hr).alias("min_heart_rate"),
        F.max(hr).alias("max_heart_rate"),
        F.count("patient_id").alias("total_readings"),
        F.stddev_samp(hr).alias("sdhr"),
        count_label(S.LOW_ALERT).alias("low_alerts"),
        count_label(S.HIGH_ALERT).alias("high_alerts"),
        count_label(S.CRITICAL_ALERT).alias("critical_alerts"),
    ]


def window_column(
    time_col: str = "event_time", size: str = S.WINDOW_SIZE, slide: str = S.WINDOW_SLIDE
) -> Column:
    """The epoch-aligned window struct; rows with a NULL time fall in none."""
    return F.window(time_col, size, slide)


def aggregate_windows(windowed: DataFrame, *placed_by: str) -> DataFrame:
    """Aggregate rows that carry a ``window`` struct into window metrics.

    `placed_by` are columns that follow from the window and by which, with the patient, rows are placed already.
    """
    return windowed.groupBy(*placed_by, "window", "patient_id").agg(*metric_aggregates()).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *METRIC_COLUMNS[2:],
    )


def _micros(interval: str) -> Column:
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {interval}"))


def _hour(micros: Column) -> Column:
    return F.floor(micros / F.lit(3_600_000_000))


def _starts(time_col: str, size: str, slide: str) -> Column:
    """When the windows start that ``window_column`` gives; unlike it, this leaves rows known as placed."""
    at, step = F.unix_micros(time_col), _micros(slide)
    return F.sequence((F.floor((at - _micros(size)) / step) + 1) * step, F.floor(at / step) * step, step)


def _gathered(readings: DataFrame, time_col: str, size: str) -> DataFrame:
    """Readings placed by patient and each hour (`_hour`) in which a window that holds them may start."""
    at = F.unix_micros(time_col)
    hours = F.sequence(_hour(at - _micros(size) + 1), _hour(at))
    partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return readings.select(
        F.col(time_col).alias("_time"), "patient_id", "heart_rate", "alert_type", F.explode(hours).alias("_hour")
    ).repartition(partitions, "patient_id", "_hour")


def window_metrics(
    readings: DataFrame,
    size: str = S.WINDOW_SIZE,
    slide: str = S.WINDOW_SLIDE,
    time_col: str = "event_time",
) -> DataFrame:
    """Mean, min, max, sample deviation, readings and alert counts per window and patient.

    `readings` needs patient_id, heart_rate, alert_type and `time_col`. Works on
    streams too; put ``withWatermark`` on `time_col` first.
    """
    values = ("patient_id", "heart_rate", "alert_type")
    if readings.isStreaming or size == slide:
        return aggregate_windows(readings.select(window_column(time_col, size, slide).alias("window"), *values))
    started = _gathered(readings, time_col, size).select(*values, "_hour", F.explode(_starts("_time", size, slide)).alias("_start"))
    bounds = [F.timestamp_micros("_start").alias("start"), F.timestamp_micros(F.col("_start") + _micros(size)).alias("end")]
    windowed = started.where(_hour(F.col("_start")) == F.col("_hour")).select(F.struct(*bounds).alias("window"), *values, "_hour")
    return aggregate_windows(windowed, "_hour")


def with_alert_totals(metrics: DataFrame) -> DataFrame:
    """Add total_alerts (all three labels) and resting_alerts (low + critical)."""
    return metrics.withColumns(
        {
            "total_alerts": F.col("low_alerts") + F.col("high_alerts") + F.col("critical_alerts"),
            "resting_alerts": F.col("low_alerts") + F.col("critical_alerts"),
        }
    )


def with_profile(metrics: DataFrame, cutoff: float = S.REST_RATIO_CUTOFF) -> DataFrame:
    """Add total_alerts, resting_alerts, rest_alert_ratio and clinical_profile."""
    totals = with_alert_totals(metrics)
    ratio = totals.withColumn("rest_alert_ratio", rest_alert_ratio("resting_alerts", "total_alerts"))
    return ratio.withColumn(
        "clinical_profile", clinical_profile("total_alerts", "rest_alert_ratio", cutoff)
    )


def profile_report(profiled: DataFrame) -> DataFrame:
    """The eight output columns, window bounds as UTC text."""
    return profiled.select(
        window_text("window_start").alias("window_start"),
        window_text("window_end").alias("window_end"),
        *PROFILE_COLUMNS[2:],
    )


def rest_ratio_report(profiled: DataFrame) -> DataFrame:
    """Alert totals and the rest share that decide each window's profile."""
    return profiled.select(
        window_text("window_start").alias("window_start"),
        window_text("window_end").alias("window_end"),
        "patient_id",
        "low_alerts",
        "high_alerts",
        "critical_alerts",
        "total_alerts",
        "resting_alerts",
        "rest_alert_ratio",
        "clinical_profile",
    )


def window_profile(
    readings: DataFrame,
    size: str = S.WINDOW_SIZE,
    slide: str = S.WINDOW_SLIDE,
    time_col: str = "event_time",
) -> DataFrame:
    """Clinical profile per window and patient from readings with an event time."""
    return profile_report(with_profile(window_metrics(readings, size, slide, time_col)))


def profile_distribution(profiled: DataFrame) -> DataFrame:
    """Windows, patients, readings and alerts behind each clinical profile."""
    half = (F.col("total_alerts") > 0) & (F.col("resting_alerts") * 2 == F.col("total_alerts"))
    return profiled.groupBy("clinical_profile").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("total_readings").cast("bigint").alias("readings"),
        F.sum("total_alerts").cast("bigint").alias("alerts"),
        F.count_if(half).alias("ratio_half"),
    )
