"""Spells: runs of neighbouring windows in which a patient keeps one clinical profile.

A patient's windows are first joined within each day, which holds at most 8,640 of them. Only the pieces
that touch midnight can go on in the next day; these few are then joined over the whole history. No
task gets all windows of a busy patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions.time import interval_index

SLIDE_SECONDS = 10
WINDOW_SECONDS = 300
#: Window starts in a day.
_PER_DAY = 86_400 // SLIDE_SECONDS


def _joined(rows: DataFrame, by: list[str]) -> DataFrame:
    """Join neighbouring rows with one profile; `first` and `last` number their first and last window."""
    order = Window.partitionBy(*by).orderBy("first")
    before = F.lag(F.struct("last", "clinical_profile")).over(order)
    marked = rows.withColumn("_before", F.when(before["last"] == F.col("first") - 1, before["clinical_profile"]))
    starts = ~F.col("_before").eqNullSafe(F.col("clinical_profile"))
    return (
        marked.withColumn("_spell", F.sum(starts.cast("int")).over(order))
        .groupBy(*by, "_spell")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.first("clinical_profile").alias("clinical_profile"),
            F.min_by(F.coalesce("_before", "previous_profile"), "first").alias("previous_profile"),
            F.sum("windows").alias("windows"),
            F.max("peak_alerts").alias("peak_alerts"),
        )
        .drop("_spell")
    )


def profile_spells(profiled: DataFrame) -> DataFrame:
    """One row per patient and spell, from windows with `clinical_profile` and `total_alerts`.

    A change of profile ends a spell, and so does a missing window. `previous_profile` is that of
    the window just before the spell, NULL if there is none. Rows without a patient are one group.
    """
    start = interval_index("window_start", SLIDE_SECONDS)
    windows = profiled.select(
        "patient_id",
        F.floor(start / _PER_DAY).alias("day"),
        start.alias("first"),
        start.alias("last"),
        "clinical_profile",
        F.lit(None).cast("string").alias("previous_profile"),
        F.lit(1).cast("long").alias("windows"),
        F.col("total_alerts").alias("peak_alerts"),
    )
    pieces = _joined(windows, ["patient_id", "day"]).withColumn(
        "goes_on", (F.pmod("first", F.lit(_PER_DAY)) == 0) | (F.pmod(F.col("last") + 1, F.lit(_PER_DAY)) == 0)
    )
    spells = pieces.where("NOT goes_on").drop("day", "goes_on")
    spells = spells.unionByName(_joined(pieces.where("goes_on"), ["patient_id"]))

    def moment(windows: Column, seconds: int) -> Column:
        return F.timestamp_seconds(windows * SLIDE_SECONDS + seconds)

    return spells.select(
        "patient_id",
        moment(F.col("first"), 0).alias("spell_start"),
        moment(F.col("last"), WINDOW_SECONDS).alias("spell_end"),
        "clinical_profile",
        "previous_profile",
        "windows",
        "peak_alerts",
    )
