"""Analytics over stored readings: window profiles, summaries and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch import schema as S
from pulsewatch.functions.rules import alert_status
from pulsewatch.operators import incidents, reports
from pulsewatch.operators import summary as summ
from pulsewatch.operators import windows as win
from pulsewatch.operators.copies import without_copies
from pulsewatch.operators.sequence import with_previous
from pulsewatch.operators.spells import profile_spells
from pulsewatch.session import configure, new_output_dir
from pulsewatch.sinks import files
from pulsewatch.sources.events import events_to_readings
from pulsewatch.sources.tables import read_table

_WINDOW_INPUT = ("patient_id", "timestamp", "heart_rate", "alert_type")


def _readings(spark: SparkSession, root: str, columns: tuple[str, ...] = _WINDOW_INPUT) -> DataFrame:
    return read_table(configure(spark), root, "readings", columns)


def window_profile(spark: SparkSession, root: str) -> DataFrame:
    """Clinical profile per patient and 5-minute window sliding by 10 seconds."""
    return win.window_profile(win.with_event_time(_readings(spark, root)))


def window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All window statistics before profiling, window bounds as timestamps."""
    return win.window_metrics(win.with_event_time(_readings(spark, root)))


def tumbling_window_metrics(spark: SparkSession, root: str, size: str = S.WINDOW_SIZE) -> DataFrame:
    """Window statistics on non-overlapping windows: each reading counts once."""
    return win.window_metrics(win.with_event_time(_readings(spark, root)), size=size, slide=size)


def window_rest_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Alert totals and the rest share that decide each window's profile."""
    metrics = win.window_metrics(win.with_event_time(_readings(spark, root)))
    return win.rest_ratio_report(win.with_profile(metrics))


def profile_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How often each clinical profile occurs, with the patients, readings and alerts behind it."""
    metrics = win.window_metrics(win.with_event_time(_readings(spark, root)))
    return win.profile_distribution(win.with_profile(metrics))


def patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative statistics and alert counts per patient over all readings."""
    return summ.patient_summary(_readings(spark, root, ("patient_id", "heart_rate", "alert_type")))


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored alert label against the label the current rules give, counted per pair."""
    readings = _readings(spark, root, ("heart_rate", "activity", "alert_type"))
    return (
        readings.withColumn("expected_alert_type", alert_status("heart_rate", "activity"))
        .groupBy("alert_type", "expected_alert_type")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def events_window_profile(spark: SparkSession, root: str) -> DataFrame:
    """Window profiles over readings derived from the shared event log."""
    events = read_table(configure(spark), root, "events", ("event_id", "ts", "user_id", "event_type", "value"))
    return win.window_profile(win.with_event_time(events_to_readings(events)))


def patient_summary_upsert(spark: SparkSession, root: str, cut=None) -> DataFrame:
    """Build the patient summary from files committed before `cut`, then merge in the rest.

    The table keeps additive state (rate sum and count, extremes, counts) so
    a merge is exact. `cut` defaults to the midpoint of the commit times.
    """
    readings = _readings(spark, root, ("patient_id", "heart_rate", "alert_type", "committed_at"))
    if cut is None:
        bounds = readings.agg(
            F.unix_micros(F.min("committed_at")).alias("lo"), F.unix_micros(F.max("committed_at")).alias("hi")
        ).first()
        if bounds["lo"] is None:
            return summ.patient_summary(readings)
        cut_col = F.timestamp_micros(F.lit((bounds["lo"] + bounds["hi"]) // 2))
    else:
        cut_col = F.lit(cut).cast("timestamp")
    out = new_output_dir(spark, "patient-summary")
    first = summ.summary_state(readings.filter(F.col("committed_at") < cut_col))
    first.write.mode("errorifexists").parquet(f"{out}/v=0")
    current = spark.read.parquet(f"{out}/v=0")
    update = summ.summary_state(readings.filter(F.col("committed_at") >= cut_col))
    summ.merge_states(current, update).write.mode("errorifexists").parquet(f"{out}/v=1")
    return summ.summary_from_state(spark.read.parquet(f"{out}/v=1"))


def compact_readings(spark: SparkSession, root: str, num_files: int = 8) -> DataFrame:
    """Rewrite the stored readings into at most `num_files` files and read them back."""
    readings = read_table(configure(spark), root, "readings")
    out = new_output_dir(spark, "compacted-readings")
    files.compact(readings, out, num_files)
    return spark.read.parquet(out)


def ingest_latency(spark: SparkSession, root: str, watermark_seconds: int = 600) -> DataFrame:
    """Per hour of commit time: how far behind their event time readings were stored.

    Delay is commit time minus event time, in seconds, over readings with a
    readable timestamp. ``beyond_watermark`` counts readings stored more than
    `watermark_seconds` after their event, which a live monitor with that
    watermark may drop; it guides the choice of watermark. Percentiles are
    approximate (bounded memory per group).
    """
    readings = win.with_event_time(_readings(spark, root, ("timestamp", "committed_at")))
    delay = (F.unix_micros("committed_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        readings.select(F.date_trunc("hour", "committed_at").alias("commit_hour"), delay.alias("delay"))
        .groupBy("commit_hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("delay").alias("timed_readings"),
            F.percentile_approx("delay", 0.5).alias("median_delay_s"),
            F.percentile_approx("delay", 0.95).alias("p95_delay_s"),
            F.max("delay").alias("max_delay_s"),
            F.count_if(F.col("delay") > F.lit(float(watermark_seconds))).alias("beyond_watermark"),
        )
    )


def device_gap_report(spark: SparkSession, root: str, min_gap_seconds: int = 120) -> DataFrame:
    """Gaps longer than `min_gap_seconds` between consecutive readings of a device.

    Devices send a reading every 1 to 60 seconds while a session runs; a
    longer gap means the device stopped, lost contact or buffered offline.
    Readings are ordered by event time per device (readable times only).
    """
    readings = win.with_event_time(_readings(spark, root, ("device_id", "patient_id", "timestamp")))
    timed = readings.filter(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "device_id", "patient_id", "event_time"
    )
    # Ties in time (repeated readings) are ordered by patient, NULL first, so the
    # reading that ends a gap is well defined.
    paired = with_previous(timed, "device_id", ["event_time", "patient_id"], ["event_time"])
    gap = (F.unix_micros("event_time") - F.unix_micros("previous_event_time")) / F.lit(1_000_000.0)
    return (
        paired.withColumn("gap_seconds", gap)
        .filter(F.col("gap_seconds") > F.lit(float(min_gap_seconds)))
        .select(
            "device_id",
            "patient_id",
            F.col("previous_event_time").alias("gap_start"),
            F.col("event_time").alias("gap_end"),
            "gap_seconds",
        )
    )


def device_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per device: readings stamped after they were stored, and the largest lead and lag.

    A reading cannot be stored before it is taken, so an event time after the
    commit time means the device clock runs ahead; such clocks push the
    shared watermark forward for every patient. A large lag marks buffered
    uploads or a clock running behind.
    """
    readings = win.with_event_time(_readings(spark, root, ("device_id", "timestamp", "committed_at")))
    lead = (F.unix_micros("event_time") - F.unix_micros("committed_at")) / F.lit(1_000_000.0)
    return (
        readings.filter(F.col("event_time").isNotNull())
        .select("device_id", lead.alias("lead"))
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("timed_readings"),
            F.count_if(F.col("lead") > 0).alias("ahead_readings"),
            F.max("lead").alias("max_lead_s"),
            (-F.min("lead")).alias("max_lag_s"),
        )
    )


def patient_profile_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When each clinical profile of a patient began, how long it held, and what it followed."""
    metrics = win.window_metrics(win.with_event_time(_readings(spark, root)))
    return profile_spells(win.with_profile(metrics))


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """Store each reading once in a new folder, and return what is stored there."""
    readings = _readings(spark, root, (*S.READING_FIELDS, "file_name", "committed_at"))
    out = new_output_dir(spark, "readings-once")
    without_copies(readings).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's alerts grouped into incidents, for one entry per incident and not per reading."""
    return incidents.alert_incidents(win.with_event_time(_readings(spark, root)))


def resting_sdhr(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, the spread of the heart rate at rest, a sign of cardiac instability."""
    return reports.resting_spread(win.with_event_time(_readings(spark, root, (*_WINDOW_INPUT, "activity"))))


def relabel_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """The windows whose profile relabelling the stored history would change, to review them first."""
    return reports.profile_changes(win.with_event_time(_readings(spark, root, (*_WINDOW_INPUT, "activity"))))


def patient_day_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily report on each patient."""
    return reports.day_report(win.with_event_time(_readings(spark, root, (*_WINDOW_INPUT, "activity"))))
