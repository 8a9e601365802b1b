"""Plain-Python statements of the ingest and read-back rules, row by row.

Slow and obvious on purpose: tests run them on small tables and compare
with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re

EVENT_TIME = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?")
RFC3339 = re.compile(r"(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}):(\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})")
ACTIVITIES = {"rest", "walking", "running", "sleeping"}
LABELS = {"normal", "low_alert", "high_alert", "critical_alert"}


def _instant(m) -> dt.datetime | None:
    date, hm, ss, frac, zone = m.groups()
    try:
        y, mo, d = (int(x) for x in date.split("-"))
        h, mi = (int(x) for x in (hm or "00:00").split(":"))
        s = int(ss or 0)
        us = int(((frac or ".")[1:] + "000000")[:6]) if frac else 0
        t = dt.datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None
    zone = (zone or "Z").upper()
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 18 or zm > 59:
            return None
        t -= sign * dt.timedelta(hours=zh, minutes=zm)
    return t


def event_time(text):
    if text is None:
        return None
    m = EVENT_TIME.fullmatch(text)
    return _instant(m) if m else None


def rfc3339(text) -> bool:
    m = RFC3339.fullmatch(text)
    return bool(m) and _instant(m) is not None


def _object(text):
    try:
        value = json.loads(text, parse_constant=lambda c: float("nan"))
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return json.dumps(v)


def _as_int(v):
    if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
        return v
    return None


def status(hr, activity, inclusive=True, critical=True):
    if hr is None:
        return None
    if hr < 50:
        return "low_alert"
    above = hr >= 110 if inclusive else hr > 110
    if critical and above and activity == "rest":
        return "critical_alert"
    if above:
        return "high_alert"
    return "normal"


def parse_body(body):
    """(reason, fields) of one delivery body; fields is None when rejected."""
    obj = _object(body)
    if obj is None:
        return "not_object", None
    hr = _as_int(obj.get("heart_rate"))
    if hr is None:
        return "no_integer_rate", None
    return None, obj


def ingest_row(delivery_id, body):
    reason, obj = parse_body(body)
    if reason:
        return None
    hr = obj["heart_rate"]
    fields = {k: _as_text(obj.get(k)) for k in ("patient_id", "device_id", "timestamp", "activity")}
    st = status(hr, fields["activity"])
    preset = _as_text(obj.get("alert_type"))
    enriched = dict(obj)
    if obj.get("alert_type") is None:
        enriched["alert_type"] = st
    return {
        "delivery_id": delivery_id,
        **fields,
        "heart_rate": hr,
        "alert_status": st,
        "alert_type": preset if preset is not None else st,
        "body": enriched,
    }


def read_line(line):
    """The six fields of a stored line (all None when it is no JSON object)."""
    obj = _object(line)
    if obj is None:
        return {k: None for k in ("patient_id", "device_id", "timestamp", "heart_rate", "activity", "alert_type")}
    out = {k: _as_text(obj.get(k)) for k in ("patient_id", "device_id", "timestamp", "activity", "alert_type")}
    out["heart_rate"] = _as_int(obj.get("heart_rate"))
    return out


def _jtype(obj, key):
    if key not in obj or obj[key] is None:
        return "missing"
    return "string" if isinstance(obj[key], str) else "other"


def payload_violations(body):
    obj = _object(body)
    out = []
    fields = ("patient_id", "device_id", "timestamp", "activity")
    out += [f"{f}_missing" for f in fields if _jtype(obj, f) == "missing"]
    out += [f"{f}_type" for f in fields if _jtype(obj, f) == "other"]
    if _jtype(obj, "timestamp") == "string" and not rfc3339(obj["timestamp"]):
        out.append("timestamp_format")
    hr = obj["heart_rate"]
    if hr < 30 or hr > 250:
        out.append("heart_rate_range")
    if _jtype(obj, "activity") == "string" and obj["activity"] not in ACTIVITIES:
        out.append("activity_enum")
    return out


def line_violations(line):
    obj = _object(line)
    if obj is None:
        return ["not_object"]
    out = []
    for f in ("patient_id", "device_id", "timestamp", "heart_rate", "activity", "alert_type"):
        t = _jtype(obj, f)
        if t == "missing":
            out.append(f"{f}_missing")
        elif f == "heart_rate":
            if _as_int(obj[f]) is None:
                out.append(f"{f}_type")
        elif t == "other":
            out.append(f"{f}_type")
    if _jtype(obj, "timestamp") == "string" and not rfc3339(obj["timestamp"]):
        out.append("timestamp_format")
    hr = _as_int(obj.get("heart_rate"))
    if hr is not None and (hr < 30 or hr > 250):
        out.append("heart_rate_range")
    if _jtype(obj, "activity") == "string" and obj["activity"] not in ACTIVITIES:
        out.append("activity_enum")
    if _jtype(obj, "alert_type") == "string" and obj["alert_type"] not in LABELS:
        out.append("alert_type_enum")
    return out
