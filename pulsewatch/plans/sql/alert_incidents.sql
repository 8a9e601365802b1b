-- Alerts of a patient at most five minutes apart form an incident, in DuckDB.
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
    ), alerts AS (
    SELECT *, t - lag(t) OVER (PARTITION BY patient_id ORDER BY t) AS pause
    FROM timed
    WHERE t IS NOT NULL AND alert_type IN ('low_alert', 'high_alert', 'critical_alert')
), numbered AS (
    SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 300000000)
                  OVER (PARTITION BY patient_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS incident
    FROM alerts
)
SELECT patient_id, make_timestamp(min(t)) AS incident_start, make_timestamp(max(t)) AS incident_end,
       count(*) FILTER (WHERE alert_type = 'low_alert')::BIGINT AS low_alerts,
       count(*) FILTER (WHERE alert_type = 'high_alert')::BIGINT AS high_alerts,
       count(*) FILTER (WHERE alert_type = 'critical_alert')::BIGINT AS critical_alerts,
       min(heart_rate) AS min_heart_rate, max(heart_rate) AS max_heart_rate
FROM numbered
GROUP BY patient_id, incident
