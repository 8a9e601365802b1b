"""Classification and profiling rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch import schema as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alert_status(
    heart_rate: Column | str = "heart_rate",
    activity: Column | str = "activity",
    low: int = S.LOW_BPM,
    high: int = S.HIGH_BPM,
    inclusive_high: bool = True,
    critical: bool = True,
) -> Column:
    """Alert label of a reading; the first matching rule wins.

    low_alert below `low` whatever the activity; critical_alert at or above
    `high` (strictly above with ``inclusive_high=False``) when the activity is
    exactly ``rest``; high_alert at or above `high`; normal otherwise. A NULL
    rate gives a NULL label. ``critical=False`` drops the critical rule.
    """
    hr = _col(heart_rate)
    act = _col(activity)
    above = hr >= F.lit(high) if inclusive_high else hr > F.lit(high)
    expr = F.when(hr.isNull(), F.lit(None).cast("string")).when(hr < F.lit(low), F.lit(S.LOW_ALERT))
    if critical:
        expr = expr.when(above & act.eqNullSafe(F.lit(S.REST)), F.lit(S.CRITICAL_ALERT))
    return expr.when(above, F.lit(S.HIGH_ALERT)).otherwise(F.lit(S.NORMAL))


def count_label(label: str, alert_type: Column | str = "alert_type") -> Column:
    """Rows whose alert label is exactly `label` (0 when there are none)."""
    return F.count_if(_col(alert_type).eqNullSafe(F.lit(label)))


def rest_alert_ratio(resting: Column | str, total: Column | str) -> Column:
    """Share of alerts raised at rest, 0.0 when a window has no alerts."""
    return F.coalesce(F.try_divide(_col(resting), _col(total)).cast("double"), F.lit(0.0))


def clinical_profile(
    total_alerts: Column | str,
    ratio: Column | str,
    cutoff: float = S.REST_RATIO_CUTOFF,
) -> Column:
    """STABLE without alerts; ARRHYTHMIA SUSPECTED above the cutoff; else exertion."""
    return (
        F.when(_col(total_alerts) == 0, F.lit(S.STABLE))
        .when(_col(ratio) > F.lit(cutoff), F.lit(S.ARRHYTHMIA_SUSPECTED))
        .otherwise(F.lit(S.PHYSIOLOGICAL_EXERTION))
    )


def alert_message(
    patient_id: Column | str = "patient_id",
    heart_rate: Column | str = "heart_rate",
    status: Column | str = "alert_status",
    activity: Column | str = "activity",
) -> Column:
    """The warning line of an alert; NULL fields are written as empty text."""
    parts = S.ALERT_MESSAGE_TEMPLATE.split("{}")
    values = [_col(patient_id), _col(heart_rate).cast("string"), _col(status), _col(activity)]
    pieces: list[Column] = []
    for text, value in zip(parts, values):
        pieces.append(F.lit(text))
        pieces.append(F.coalesce(value, F.lit("")))
    pieces.append(F.lit(parts[-1]))
    return F.concat(*pieces)
