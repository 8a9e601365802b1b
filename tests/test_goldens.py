"""The demo's fifteen readings, the five-reading sample, and rule boundaries."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from pulsewatch.operators import ingest as ing
from pulsewatch.operators import windows as win

# The demo's fifteen made-up readings: (time, patient, bpm, activity, expected label).
DEMO = [
    ("10:00:00", "p001", 72, "rest", "normal"),
    ("10:00:00", "p001", 75, "rest", "normal"),
    ("10:00:00", "p001", 70, "rest", "normal"),
    ("10:00:01", "p002", 125, "running", "high_alert"),
    ("10:00:01", "p002", 130, "running", "high_alert"),
    ("10:00:02", "p002", 135, "running", "high_alert"),
    ("10:00:02", "p003", 45, "sleeping", "low_alert"),
    ("10:00:02", "p003", 42, "sleeping", "low_alert"),
    ("10:00:03", "p003", 48, "sleeping", "low_alert"),
    ("10:00:03", "p001", 120, "rest", "critical_alert"),
    ("10:00:04", "p001", 128, "rest", "critical_alert"),
    ("10:00:04", "p001", 78, "walking", "normal"),
    ("10:00:04", "p002", 115, "walking", "high_alert"),
    ("10:00:05", "p003", 55, "rest", "normal"),
    ("10:00:05", "p001", 71, "rest", "normal"),
]


def _readings(spark, rows):
    return spark.createDataFrame(
        [(p, f"d-{p}", f"2026-05-29T{t}Z", hr, act) for t, p, hr, act, *_ in rows],
        "patient_id string, device_id string, timestamp string, heart_rate int, activity string",
    )


def test_demo_labels(spark):
    labelled = ing.classify(_readings(spark, DEMO)).collect()
    assert [r["alert_status"] for r in labelled] == [row[4] for row in DEMO]


def _runs(profile):
    rows = sorted(profile.collect(), key=lambda r: (r["patient_id"], r["window_start"]))
    runs = []
    for r in rows:
        values = (
            r["patient_id"],
            round(r["average_heart_rate"], 6),
            None if r["sdhr"] is None else round(r["sdhr"], 6),
            r["total_readings"],
            r["total_alerts"],
            r["clinical_profile"],
        )
        if runs and runs[-1][0] == values:
            runs[-1][2] = r["window_start"][11:]
            runs[-1][3] += 1
        else:
            runs.append([values, r["window_start"][11:], r["window_start"][11:], 1])
    return [(v, first, last, n) for v, first, last, n in runs]


def test_demo_window_profile(spark):
    readings = win.with_event_time(ing.classify(_readings(spark, DEMO), out_col="alert_type"))
    assert _runs(win.window_profile(readings)) == [
        (("p001", 87.714286, 25.038066, 7, 2, "ARRHYTHMIA SUSPECTED"), "09:55:10", "10:00:00", 30),
        (("p002", 126.25, 8.539126, 4, 4, "PHYSIOLOGICAL EXERTION"), "09:55:10", "10:00:00", 30),
        (("p003", 47.5, 5.567764, 4, 3, "ARRHYTHMIA SUSPECTED"), "09:55:10", "10:00:00", 30),
    ]


# A made-up five-reading sample that spans several windows.
SAMPLE = [
    ("10:00:00", "p001", 72, "rest"),
    ("10:01:00", "p001", 78, "walking"),
    ("10:02:00", "p001", 130, "rest"),
    ("10:00:00", "p002", 45, "sleeping"),
    ("10:01:00", "p002", 48, "rest"),
]


def test_sample_window_profile(spark):
    readings = win.with_event_time(ing.classify(_readings(spark, SAMPLE), out_col="alert_type"))
    assert _runs(win.window_profile(readings)) == [
        (("p001", 72.0, None, 1, 0, "STABLE"), "09:55:10", "09:56:00", 6),
        (("p001", 75.0, 4.242641, 2, 0, "STABLE"), "09:56:10", "09:57:00", 6),
        (("p001", 93.333333, 31.895663, 3, 1, "ARRHYTHMIA SUSPECTED"), "09:57:10", "10:00:00", 18),
        (("p001", 104.0, 36.769553, 2, 1, "ARRHYTHMIA SUSPECTED"), "10:00:10", "10:01:00", 6),
        (("p001", 130.0, None, 1, 1, "ARRHYTHMIA SUSPECTED"), "10:01:10", "10:02:00", 6),
        (("p002", 45.0, None, 1, 1, "ARRHYTHMIA SUSPECTED"), "09:55:10", "09:56:00", 6),
        (("p002", 46.5, 2.12132, 2, 2, "ARRHYTHMIA SUSPECTED"), "09:56:10", "10:00:00", 24),
        (("p002", 48.0, None, 1, 1, "ARRHYTHMIA SUSPECTED"), "10:00:10", "10:01:00", 6),
    ]


def test_rule_boundaries(spark):
    cases = [(49, "running"), (50, "rest"), (109, "rest"), (110, "rest"), (110, "walking"),
             (111, "rest"), (111, "sleeping"), (120, None), (None, "rest")]
    df = spark.createDataFrame(cases, "heart_rate int, activity string")
    current = [r["alert_status"] for r in ing.classify(df).collect()]
    earlier = [r["alert_status"] for r in ing.classify(df, inclusive_high=False).collect()]
    no_critical = [r["alert_status"] for r in ing.classify(df, inclusive_high=False, critical=False).collect()]
    assert current == ["low_alert", "normal", "normal", "critical_alert", "high_alert",
                       "critical_alert", "high_alert", "high_alert", None]
    assert earlier == ["low_alert", "normal", "normal", "normal", "normal",
                       "critical_alert", "high_alert", "high_alert", None]
    assert no_critical == ["low_alert", "normal", "normal", "normal", "normal",
                           "high_alert", "high_alert", "high_alert", None]


def test_profile_boundaries(spark):
    cases = [(0, 0, 0), (0, 1, 0), (1, 1, 0), (0, 1, 1), (1, 1, 1), (1, 0, 0)]
    df = spark.createDataFrame(cases, "low_alerts long, high_alerts long, critical_alerts long")
    got = [(round(r["rest_alert_ratio"], 6), r["clinical_profile"]) for r in win.with_profile(df).collect()]
    assert got == [(0.0, "STABLE"), (0.0, "PHYSIOLOGICAL EXERTION"), (0.5, "PHYSIOLOGICAL EXERTION"),
                   (0.5, "PHYSIOLOGICAL EXERTION"), (0.666667, "ARRHYTHMIA SUSPECTED"), (1.0, "ARRHYTHMIA SUSPECTED")]


def test_event_time_shapes(spark):
    texts = ["2026-05-29T10:00:00Z", "2026-05-29T12:00:00+02:00", "2026-05-29 10:00:00", "2026-05-29",
             "2026-05-29T10:00", "2026-05-29T10:00:00.250Z", "27/05/2026 10:00:00", "n/a", "NaN", "",
             "2026", "2026-02-30T10:00:00Z", "2026-13-40T25:61:00Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    got = [None if r["event_time"] is None else r["event_time"].isoformat() for r in win.with_event_time(df).collect()]
    assert got == ["2026-05-29T10:00:00", "2026-05-29T10:00:00", "2026-05-29T10:00:00", "2026-05-29T00:00:00",
                   "2026-05-29T10:00:00", "2026-05-29T10:00:00.250000", None, None, None, None,
                   None, None, None, None]


def test_bad_payloads(spark):
    # made-up bodies for the test, several deliberately broken
    bodies = [
        '{"patient_id": "p001", "heart_rate": 72', "[1]", "", "null", "a=1&b=2", '{"heart_rate": 1} x',
        '{"heart_rate": "72"}', '{"heart_rate": 72.5}', '{"heart_rate": 72.0}', '{"heart_rate": null}',
        '{"patient_id": 7, "heart_rate": 250, "activity": "cycling"}',
        '{"patient_id": "p001", "heart_rate": 120, "activity": "rest", "alert_type": "high_alert"}',
        '{"patient_id": "p001",\n "heart_rate": 45, "alert_type": null, "battery": 80}',
        '{"heart_rate": 3000000000}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "delivery_id long, body string")
    df = df.withColumn("received_at", F.current_timestamp())
    reasons = {r["delivery_id"]: r["reason"] for r in ing.quarantine(df).collect()}
    assert reasons == {0: "not_object", 1: "not_object", 2: "not_object", 3: "not_object", 4: "not_object",
                       5: "not_object", 6: "no_integer_rate", 7: "no_integer_rate", 8: "no_integer_rate",
                       9: "no_integer_rate", 13: "no_integer_rate"}
    kept = {r["delivery_id"]: r for r in ing.ingest(df).collect()}
    assert kept[10]["patient_id"] == "7" and kept[10]["alert_status"] == "high_alert"
    assert kept[11]["alert_type"] == "high_alert" and kept[11]["alert_status"] == "critical_alert"
    assert "\n" not in kept[12]["body"]
    assert json.loads(kept[12]["body"]) == {
        "patient_id": "p001", "heart_rate": 45, "alert_type": "low_alert", "battery": 80
    }
    alerts = ing.alert_log(ing.ingest(df)).collect()
    assert sorted(r["delivery_id"] for r in alerts) == [10, 11, 12]
