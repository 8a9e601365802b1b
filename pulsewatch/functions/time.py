"""Event-time parsing and time formatting.

Devices write their clock as text. Only ISO-8601 shapes are accepted:
``yyyy-MM-dd``, optionally followed by ``T`` or one space and
``HH:mm[:ss[.fraction]]``, optionally followed by ``Z`` or ``+HH:mm``/``-HH:mm``.
A missing zone means UTC. Spark's own string-to-timestamp cast is laxer (it
takes ``2026`` or ``2026-05`` alone), so the shape is checked with a pattern
first and the cast only checks that the date and time are real.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, optional time, optional zone.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\z"
)

# RFC 3339 date-time, as the device contract requires it (T and Z in either case).
RFC3339_PATTERN = r"^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}):(\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})\z"

# Output format of window bounds.
WINDOW_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _canonical(text: Column, pattern: str) -> Column:
    """Rebuild the text as yyyy-MM-ddTHH:mm:ss[.f]zone with UTC as the default zone."""

    def group(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    def or_default(c: Column, default: str) -> Column:
        return F.when(c == "", F.lit(default)).otherwise(c)

    return F.concat(
        group(1),
        F.lit("T"),
        or_default(group(2), "00:00"),
        F.lit(":"),
        or_default(group(3), "00"),
        group(4),
        F.upper(or_default(group(5), "Z")),
    )


def parse_event_time(text: Column | str) -> Column:
    """Timestamp of a device clock string, or NULL when it is not a real ISO instant.

    Text without a zone is read in the session time zone, which ``configure``
    sets to UTC. The shapes Spark's cast itself rejects (a zone after a bare
    date or after HH:mm) are rebuilt into full form first.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.coalesce(
            text.try_cast("timestamp"),
            _canonical(text, EVENT_TIME_PATTERN).try_cast("timestamp"),
        ),
    )


def is_rfc3339(text: Column | str) -> Column:
    """True when the text is an RFC 3339 date-time with real calendar values."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        text.rlike(RFC3339_PATTERN)
        & _canonical(text, RFC3339_PATTERN).try_cast("timestamp").isNotNull(),
        F.lit(False),
    )


def window_text(ts: Column | str) -> Column:
    """A window bound as 'yyyy-MM-dd HH:mm:ss' (the session time zone must be UTC)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, WINDOW_TEXT_FORMAT)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of `seconds` since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def interval_index(ts: Column | str, seconds: int) -> Column:
    """Number of the epoch-aligned interval of `seconds` that holds the timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))
