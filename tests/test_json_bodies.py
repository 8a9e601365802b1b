"""Strict JSON checks, exact number text, and label edits that touch only the top level."""

from __future__ import annotations

import json

import pytest

from pulsewatch.operators.ingest import ingest, parse_payloads
from pulsewatch.session import configure

# All bodies here are made up for the tests, some of them deliberately broken.
BROKEN = [
    "{'heart_rate': 72}",
    '{"heart_rate": 72}] trailing',
    '{"heart_rate": 72} {"heart_rate": 73}',
    '{"heart_rate": 72, "notes": "a\tb"}',
    '{"heart_rate": 72, "notes": "a\nb"}',
    '{"heart_rate": 72},0',
    '{"heart_rate": 72',
    "[72]",
    "",
    None,
]


def deliveries(spark, bodies):
    configure(spark)
    rows = [(i, None, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "delivery_id long, received_at timestamp, body string")


def test_broken_bodies_are_no_objects(spark):
    rows = parse_payloads(deliveries(spark, BROKEN)).collect()
    assert {r.body: r.reason for r in rows} == {body: "not_object" for body in BROKEN}


def test_text_fields_keep_the_digits_of_numbers(spark):
    bodies = [
        '{"heart_rate": 72, "patient_id": 7.50, "device_id": 1e3, "activity": -2.50, "notes": "a: 7.50, \\"8.50"}',
        '{"heart_rate": 72.0, "patient_id": 1185}',
        '{"heart_rate": 72, "patient_id": "a:-", "device_id": "b, 1.50", "activity": -3e-2}',
    ]
    first, second, third = parse_payloads(deliveries(spark, bodies)).orderBy("delivery_id").collect()
    assert (first.patient_id, first.device_id, first.activity) == ("7.50", "1e3", "-2.50")
    assert (first.heart_rate, first.reason) == (72, None)
    assert (second.patient_id, second.reason) == ("1185", "no_integer_rate")
    assert (third.patient_id, third.device_id, third.activity) == ("a:-", "b, 1.50", "-3e-2")


def test_long_texts_with_escapes(spark):
    body = json.dumps({"notes": 'é"1.5' * 20_000, "heart_rate": 72, "patient_id": 1.25})
    row = parse_payloads(deliveries(spark, [body])).first()
    assert (row.heart_rate, row.patient_id, row.reason) == (72, "1.25", None)


@pytest.mark.parametrize(
    "body",
    [
        '{"meta": {"alert_type": null}, "alert_type": null, "heart_rate": 72, "x": null}',
        '{"alert_typ\\u0065": null, "heart_rate": 72}',
        '{"alert_type" : null, "heart_rate": 72}',
        '{"meta": {"alert_type": null}, "heart_rate": 72}',
    ],
)
def test_only_the_top_level_label_changes(spark, body):
    stored = json.loads(ingest(deliveries(spark, [body])).first().body)
    assert stored == json.loads(body) | {"alert_type": "normal"}
