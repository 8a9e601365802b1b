"""Physical plans: pruned scans, one shuffle per windowed job, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from pulsewatch.functions.time import parse_event_time
from pulsewatch.plans import monitoring


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def test_window_profile_plan(spark, data_root):
    plan = _plan(monitoring.window_profile(spark, os.path.join(data_root, "sf0.001")))
    assert _exchanges(plan) == 1
    assert "ReadSchema: struct<patient_id:string,timestamp:string,heart_rate:int,alert_type:string>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_patient_summary_partial_aggregation(spark, data_root):
    plan = _plan(monitoring.patient_summary(spark, os.path.join(data_root, "sf0.001")))
    assert _exchanges(plan) == 1
    assert "partial_avg" in plan


def test_window_readings_invariants(spark, data_root):
    tables = os.path.join(data_root, "odd")
    readings = spark.read.parquet(os.path.join(tables, "readings.parquet"))
    timed = readings.filter(parse_event_time("timestamp").isNotNull() & F.col("patient_id").isNotNull()).count()
    sliding = monitoring.window_metrics(spark, tables).agg(F.sum("total_readings")).first()[0]
    tumbling = monitoring.tumbling_window_metrics(spark, tables).agg(F.sum("total_readings")).first()[0]
    assert sliding == 30 * timed
    assert tumbling == timed
    distribution = monitoring.profile_distribution(spark, tables).agg(F.sum("windows")).first()[0]
    assert distribution == monitoring.window_profile(spark, tables).count()


def test_overlapping_windows_are_shuffled_as_readings(spark):
    from pyspark.sql import functions as F

    from pulsewatch.operators import windows as win

    times = ["2026-05-29 09:59:59.5", "2026-05-29 10:00:00", "2026-05-29 10:04:50", "1969-12-31 23:58:03", None]
    rows = [(p, 60 + i, "normal", t) for p in ("p1", None) for i, t in enumerate(times)]
    readings = spark.createDataFrame(rows, "patient_id string, heart_rate int, alert_type string, event_time string")
    readings = readings.withColumn("event_time", F.col("event_time").cast("timestamp"))
    found = win.window_metrics(readings)
    expanded = readings.select(win.window_column().alias("window"), "patient_id", "heart_rate", "alert_type")
    assert sorted(map(str, found.collect())) == sorted(map(str, win.aggregate_windows(expanded).collect()))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    executed = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Generate" in plan and executed.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(patient_id" in executed
