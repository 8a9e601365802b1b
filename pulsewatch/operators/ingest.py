"""Ingest: raw HTTP bodies to enriched, labelled readings.

Every step is a projection or filter, so ingest never shuffles: parse each
body in one projection, keep usable objects, classify, and add ``alert_type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch import schema as S
from pulsewatch.functions import jsonbody
from pulsewatch.functions.rules import alert_message, alert_status
from pulsewatch.functions.time import parse_event_time

# Why a body cannot be used.
NOT_OBJECT = "not_object"
NO_INTEGER_RATE = "no_integer_rate"

ENRICHED_COLUMNS = (
    "delivery_id",
    "received_at",
    "patient_id",
    "device_id",
    "timestamp",
    "heart_rate",
    "activity",
    "alert_status",
    "alert_type",
    "body",
)


def parse_payloads(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Extract the reading fields of each body and say why it is unusable, if it is.

    Adds ``_keys`` (top-level keys), the six reading fields (strings keep their
    decoded text; numbers and booleans their JSON text), ``preset_alert_type``
    (a label the body brought) and ``reason`` (NULL for a usable body).
    """
    body = F.col(body_col)
    # Each JSON pass runs once into its own column; the rest reads those columns.
    staged = df.withColumns(
        {
            "_keys": jsonbody.top_level_keys(body),
            "_single": jsonbody.is_single_value(body),
            "_fields": jsonbody.reading_fields(body),
        }
    )
    is_object = F.col("_keys").isNotNull() & F.col("_single")
    parsed = staged.withColumns(
        {
            "_keys": F.when(is_object, F.col("_keys")),
            "_fields": F.when(is_object, F.col("_fields")),
        }
    ).drop("_single")
    return parsed.withColumns(
        {
            "patient_id": F.col("_fields.patient_id"),
            "device_id": F.col("_fields.device_id"),
            "timestamp": F.col("_fields.timestamp"),
            "heart_rate": F.col("_fields.heart_rate"),
            "activity": F.col("_fields.activity"),
            "preset_alert_type": F.col("_fields.alert_type"),
            "reason": F.when(F.col("_keys").isNull(), F.lit(NOT_OBJECT)).when(
                F.col("_fields.heart_rate").isNull(), F.lit(NO_INTEGER_RATE)
            ),
        }
    ).drop("_fields")


def usable(parsed: DataFrame) -> DataFrame:
    """Bodies that are one JSON object with an integer heart rate."""
    return parsed.filter(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Bodies ingest cannot use, with the reason."""
    return parsed.filter(F.col("reason").isNotNull())


def classify(
    df: DataFrame,
    low: int = S.LOW_BPM,
    high: int = S.HIGH_BPM,
    inclusive_high: bool = True,
    critical: bool = True,
    out_col: str = "alert_status",
) -> DataFrame:
    """Add the alert label computed from heart rate and activity."""
    return df.withColumn(
        out_col,
        alert_status("heart_rate", "activity", low, high, inclusive_high, critical),
    )


def enrich(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Set ``alert_type`` to the body's own label, else the computed status.

    The body gains a top-level ``alert_type`` only where it was absent or null; all
    other keys and values are kept, nested ones of that name too. Line breaks between JSON tokens
    become spaces, so the body is one NDJSON line and the same JSON value.
    """
    labelled = F.when(F.col("preset_alert_type").isNotNull(), F.col(body_col)).otherwise(
        jsonbody.add_default_key(body_col, "_keys", "alert_type", F.col("alert_status"))
    )
    return df.withColumns(
        {
            "alert_type": F.coalesce(F.col("preset_alert_type"), F.col("alert_status")),
            body_col: jsonbody.single_line(labelled),
        }
    )


def ingest(payloads: DataFrame) -> DataFrame:
    """Usable deliveries as enriched readings (parse, keep usable, classify, enrich)."""
    return enrich(classify(usable(parse_payloads(payloads)))).select(*ENRICHED_COLUMNS)


def quarantine(payloads: DataFrame) -> DataFrame:
    """Rejected deliveries, body unchanged, with the reason."""
    return rejected(parse_payloads(payloads)).select("delivery_id", "received_at", "body", "reason")


# Ledger partitions: deliveries ingest kept and those it quarantined.
ACCEPTED = "accepted"
REJECTED = "rejected"


def ledger(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Every delivery parsed once: enriched fields when usable, a reason when not.

    ``outcome`` says which; rejected rows keep their body unchanged.
    """
    parsed = classify(parse_payloads(payloads.withColumn("_raw_body", F.col(body_col)), body_col))
    accepted = F.col("reason").isNull()
    return enrich(parsed, body_col).select(
        "delivery_id",
        "received_at",
        "patient_id",
        "device_id",
        "timestamp",
        "heart_rate",
        "activity",
        "alert_status",
        "alert_type",
        F.when(accepted, F.col(body_col)).otherwise(F.col("_raw_body")).alias("body"),
        "reason",
        F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )


def alert_log(enriched: DataFrame) -> DataFrame:
    """One WARN row per reading whose computed status is not normal."""
    return enriched.filter(F.col("alert_status") != F.lit(S.NORMAL)).select(
        "delivery_id",
        "received_at",
        parse_event_time("timestamp").alias("event_time"),
        "patient_id",
        F.lit(S.ALERT_LEVEL).alias("level"),
        alert_message().alias("message"),
    )


def with_route(enriched: DataFrame) -> DataFrame:
    """Add ``route``: 'normal' for normal status, 'alerts' for the rest."""
    return enriched.withColumn(
        "route",
        F.when(F.col("alert_status") == F.lit(S.NORMAL), F.lit("normal")).otherwise(F.lit("alerts")),
    )


def route(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split on the computed status into (alerts, normal)."""
    routed = with_route(enriched)
    return routed.filter(F.col("route") == "alerts"), routed.filter(F.col("route") == "normal")


def merge_routes(*branches: DataFrame) -> DataFrame:
    """Rejoin routed branches, keeping duplicates."""
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def route_by_type(enriched: DataFrame, labels: tuple[str, ...] = S.ALERT_LABELS) -> dict[str, DataFrame]:
    """One branch per alert type (exact label match). For storage, prefer
    ``partitionBy("alert_type")``, which writes every branch in one pass."""
    return {label: enriched.filter(F.col("alert_type") == F.lit(label)) for label in labels}
