-- Windows whose profile differs between stored and current labels, in DuckDB.
WITH parsed AS (
        SELECT patient_id, heart_rate, activity, alert_type,
               regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$',
                              ['d', 'hm', 's', 'f', 'z']) AS g
        FROM readings
        WHERE regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
    ), timed AS (
        SELECT patient_id, heart_rate, activity, alert_type,
               epoch_us(try_cast(g.d || 'T' || coalesce(nullif(g.hm, ''), '00:00') || ':' || coalesce(nullif(g.s, ''), '00')
                                 || g.f || coalesce(nullif(g.z, ''), 'Z') AS TIMESTAMPTZ)) AS t
        FROM parsed
    ), expanded AS (
    SELECT *, (t // 10000000 - k) * 10000000 AS ws
    FROM timed, range(30) AS r(k)
    WHERE t IS NOT NULL
), labelled AS (
    SELECT ws, patient_id, alert_type AS stored,
           CASE WHEN heart_rate IS NULL THEN alert_type
                WHEN heart_rate < 50 THEN 'low_alert'
                WHEN heart_rate >= 110 AND activity = 'rest' THEN 'critical_alert'
                WHEN heart_rate >= 110 THEN 'high_alert'
                ELSE 'normal' END AS current
    FROM expanded
), counted AS (
    SELECT ws, patient_id,
           count(*) FILTER (WHERE stored IN ('low_alert', 'high_alert', 'critical_alert')) AS stored_alerts,
           count(*) FILTER (WHERE stored IN ('low_alert', 'critical_alert')) AS stored_resting,
           count(*) FILTER (WHERE current IN ('low_alert', 'high_alert', 'critical_alert')) AS current_alerts,
           count(*) FILTER (WHERE current IN ('low_alert', 'critical_alert')) AS current_resting
    FROM labelled
    GROUP BY ws, patient_id
), profiled AS (
    SELECT *,
           CASE WHEN stored_alerts = 0 THEN 'STABLE' WHEN 2 * stored_resting > stored_alerts THEN 'ARRHYTHMIA SUSPECTED' ELSE 'PHYSIOLOGICAL EXERTION' END AS stored_profile,
           CASE WHEN current_alerts = 0 THEN 'STABLE' WHEN 2 * current_resting > current_alerts THEN 'ARRHYTHMIA SUSPECTED' ELSE 'PHYSIOLOGICAL EXERTION' END AS current_profile
    FROM counted
)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(ws + 300000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       patient_id, stored_alerts::BIGINT AS stored_alerts, current_alerts::BIGINT AS current_alerts,
       stored_profile, current_profile
FROM profiled
WHERE stored_profile <> current_profile
