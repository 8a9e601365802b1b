"""Recover quarantined deliveries whose heart rate is a whole number in another notation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import jsonbody
from pulsewatch.operators import ingest as ing

RATE = "heart_rate"
_RATE_VALUE = rf'(?<key>"{RATE}"\s*:\s*)("[^"]*"|-?[0-9][0-9.eE+-]*)'


def whole_rate(body: Column | str) -> Column:
    """The body's heart rate if it is a whole number of 32 bits, such as ``72.0``, ``7.2e1`` or ``"72"``; else NULL.

    A string may hold digits after an optional minus sign and nothing else. Numbers are compared to 27
    decimal places. A body with several top-level rates has none.
    """
    body = F.col(body) if isinstance(body, str) else body
    keys = F.filter(jsonbody.top_level_keys(body), lambda key: key == F.lit(RATE))
    kind = jsonbody.json_type(F.try_variant_get(F.try_parse_json(body), f"$.{RATE}", "variant"))
    text = F.from_json(jsonbody.quote_fractions(body), f"{RATE} STRING")[RATE]
    number = text.try_cast("decimal(38,27)")
    whole = (
        F.when(kind == "STRING", F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int")))
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT|BIGINT)") & (number == F.floor(number)), F.floor(number).try_cast("int"))
    )
    return F.when(F.size(keys) == 1, whole)


def with_plain_rate(body: Column | str, rate: Column | str) -> Column:
    """The body with `rate` as a plain integer.

    The value is replaced in place where the key stands once in the text. Otherwise the body is
    written anew from its top-level values, where numbers such as ``7.50`` become ``7.5``.
    """
    body, rate = (F.col(c) if isinstance(c, str) else c for c in (body, rate))
    plain = rate.cast("string")
    in_place = F.regexp_replace(body, F.lit(_RATE_VALUE), F.concat(F.lit("${key}"), plain))
    anew = F.to_json(
        F.transform_values(
            F.from_json(body, "map<string,variant>"),
            lambda key, old: F.when(key == F.lit(RATE), F.try_parse_json(plain)).otherwise(old),
        ),
        {"ignoreNullFields": "false"},
    )
    return F.when(F.regexp_count(body, F.lit(rf'"{RATE}"\s*:')) == 1, in_place).otherwise(anew)


def split_quarantine(quarantined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(recovered, left): deliveries as enriched readings, and those that stay in quarantine, unchanged."""
    rated = quarantined.withColumn("_rate", F.when(F.col("reason") == ing.NO_INTEGER_RATE, whole_rate("body")))
    found = rated.where("_rate IS NOT NULL")
    recovered = ing.ingest(found.select("delivery_id", "received_at", with_plain_rate("body", "_rate").alias("body")))
    return recovered, rated.where("_rate IS NULL").drop("_rate")
