"""Reports without a DuckDB statement, against plain-Python computations."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from pulsewatch.plans import monitoring
from tests import bruteforce as bf


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_latency(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    pdf = pd.read_parquet(os.path.join(tables, "readings.parquet"), columns=["timestamp", "committed_at"])
    pdf["commit_hour"] = pdf.committed_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h")
    times = pdf.timestamp.map(bf.event_time)
    commit = pdf.committed_at.dt.tz_convert("UTC").dt.tz_localize(None)
    pdf["delay"] = [
        (c - t.replace(tzinfo=None)).total_seconds() if t is not None else np.nan for c, t in zip(commit, times)
    ]
    got = {r["commit_hour"]: r for r in monitoring.ingest_latency(spark, tables).collect()}
    assert len(got) == pdf.commit_hour.nunique()
    for hour, group in pdf.groupby("commit_hour"):
        r = got[hour.to_pydatetime()]
        delays = group.delay.dropna()
        assert r["readings"] == len(group)
        assert r["timed_readings"] == len(delays)
        assert r["beyond_watermark"] == int((delays > 600).sum())
        if len(delays):
            assert r["max_delay_s"] == pytest.approx(delays.max())
            lo, hi = np.quantile(delays, [0.4, 0.6]) if len(delays) > 4 else (delays.min(), delays.max())
            assert delays.min() <= r["median_delay_s"] <= delays.max()
            assert lo - 1e-6 <= r["median_delay_s"] <= hi + 1e-6 or len(delays) <= 4


def test_with_previous_handles_hot_keys_and_batches(spark):
    from pulsewatch.operators.sequence import with_previous

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        # made-up sequence: one hot key spread over many partitions, a few small keys
        rows = [("hot", i, i * 10) for i in range(300)] + [(f"k{j}", i, j) for j in range(5) for i in range(3)]
        df = spark.createDataFrame(rows, "k string, t long, v long")
        got = {(r["k"], r["t"]): r["previous_v"] for r in with_previous(df, "k", ["t"], ["v"], num_partitions=7).collect()}
        expected = {}
        for key in {r[0] for r in rows}:
            seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
            for prev, cur in zip([None] + seq[:-1], seq):
                expected[(key, cur[1])] = None if prev is None else prev[2]
        assert got == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_device_gap_report(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    pdf = pd.read_parquet(os.path.join(tables, "readings.parquet"), columns=["device_id", "patient_id", "timestamp"])
    pdf["t"] = pdf.timestamp.map(bf.event_time)
    pdf = pdf[pdf.device_id.notna() & pdf.t.notna()].sort_values(["device_id", "t"], kind="stable")
    expected = []
    for device, group in pdf.groupby("device_id"):
        times = group.t.tolist()
        for a, b in zip(times, times[1:]):
            gap = (b - a).total_seconds()
            if gap > 120:
                expected.append((device, a, b, round(gap, 6)))
    got = [
        (r["device_id"], r["gap_start"], r["gap_end"], round(r["gap_seconds"], 6))
        for r in monitoring.device_gap_report(spark, tables).collect()
    ]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_patient_late_readings_agree_with_late_drops(spark, data_root, scale):
    from pyspark.sql import functions as F

    from pulsewatch.plans import streams

    tables = os.path.join(data_root, scale)
    drops = streams.late_window_drops(spark, tables).toPandas()
    report = {r["patient_id"]: r for r in streams.patient_late_readings(spark, tables).collect()}
    for pid, group in drops.groupby(drops.patient_id.fillna("<none>")):
        r = report[None if pid == "<none>" else pid]
        assert r["late_readings"] == len(group)
        assert r["dropped_readings"] == int((group.windows_dropped == 30).sum())
    timed = spark.read.parquet(os.path.join(tables, "readings.parquet")).select(
        F.col("patient_id"), F.col("timestamp")
    )
    from pulsewatch.functions.time import parse_event_time

    total = timed.filter(parse_event_time("timestamp").isNotNull()).count()
    assert sum(r["readings"] for r in report.values()) == total
