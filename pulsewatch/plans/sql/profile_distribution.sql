-- Windows, patients, readings and alerts per clinical profile, in DuckDB.
WITH metrics AS (
WITH parsed AS (
        SELECT patient_id, heart_rate, alert_type,
               regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$',
                              ['d', 'hm', 's', 'f', 'z']) AS g
        FROM readings
        WHERE regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
    ), timed AS (
        SELECT patient_id, heart_rate, alert_type,
               epoch_us(try_cast(g.d || 'T' || coalesce(nullif(g.hm, ''), '00:00') || ':' || coalesce(nullif(g.s, ''), '00')
                                 || g.f || coalesce(nullif(g.z, ''), 'Z') AS TIMESTAMPTZ)) AS t
        FROM parsed
    ), expanded AS (
        SELECT patient_id, heart_rate, alert_type, (t // 10000000) * 10000000 - k * 10000000 AS ws
        FROM timed, range(30) AS r(k)
        WHERE t IS NOT NULL
    )
    SELECT make_timestamp(ws) AS window_start,
           make_timestamp(ws + 300000000) AS window_end,
           patient_id,
           avg(heart_rate) AS average_heart_rate,
           min(heart_rate) AS min_heart_rate,
           max(heart_rate) AS max_heart_rate,
           count(patient_id)::BIGINT AS total_readings,
           stddev_samp(heart_rate) AS sdhr,
           count(*) FILTER (WHERE alert_type = 'low_alert')::BIGINT AS low_alerts,
           count(*) FILTER (WHERE alert_type = 'high_alert')::BIGINT AS high_alerts,
           count(*) FILTER (WHERE alert_type = 'critical_alert')::BIGINT AS critical_alerts
    FROM expanded
    GROUP BY ws, patient_id
), profiled AS (
    SELECT *, low_alerts + high_alerts + critical_alerts AS total_alerts,
           CASE WHEN low_alerts + high_alerts + critical_alerts = 0 THEN 'STABLE'
                WHEN (low_alerts + critical_alerts) / (low_alerts + high_alerts + critical_alerts) > 0.5 THEN 'ARRHYTHMIA SUSPECTED'
                ELSE 'PHYSIOLOGICAL EXERTION' END AS clinical_profile
    FROM metrics
)
SELECT clinical_profile,
       count(*)::BIGINT AS windows,
       count(DISTINCT patient_id)::BIGINT AS patients,
       sum(total_readings)::BIGINT AS readings,
       sum(total_alerts)::BIGINT AS alerts,
       count_if(total_alerts > 0 AND 2 * (low_alerts + critical_alerts) = total_alerts)::BIGINT AS ratio_half
FROM profiled
GROUP BY clinical_profile
