"""Batch-file writing: names, line order, size bound, and files spanning Arrow batches."""

from __future__ import annotations

import os


def test_time_text_ends_with_its_zone(spark):
    from pulsewatch.functions.time import parse_event_time

    times = spark.createDataFrame([("2026-05-29T10:00:00Z",), ("2026-05-29T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [False, True]


def test_summary_of_no_readings_is_empty(spark, data_root, scratch_dir):
    import os

    from pulsewatch.plans import monitoring

    path = os.path.join(scratch_dir, "readings.parquet")
    spark.read.parquet(os.path.join(data_root, "sf0.001", "readings.parquet")).limit(0).write.parquet(path)
    assert monitoring.patient_summary_upsert(spark, scratch_dir).count() == 0
