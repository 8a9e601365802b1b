-- Runs of neighbouring windows with one clinical profile per patient, in DuckDB.
WITH profiles AS (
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
)
SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
       patient_id, average_heart_rate, sdhr, total_readings,
       (low_alerts + high_alerts + critical_alerts)::BIGINT AS total_alerts,
       CASE WHEN low_alerts + high_alerts + critical_alerts = 0 THEN 'STABLE'
            WHEN (low_alerts + critical_alerts) / (low_alerts + high_alerts + critical_alerts) > 0.5 THEN 'ARRHYTHMIA SUSPECTED'
            ELSE 'PHYSIOLOGICAL EXERTION' END AS clinical_profile
FROM metrics
), placed AS (
    SELECT *, epoch_us(window_start::TIMESTAMP) // 10000000 AS i FROM profiles
), compared AS (
    SELECT *, CASE WHEN lag(i) OVER w = i - 1 THEN lag(clinical_profile) OVER w END AS before
    FROM placed WINDOW w AS (PARTITION BY patient_id ORDER BY i)
), numbered AS (
    SELECT *, sum((before IS DISTINCT FROM clinical_profile)::INT) OVER (PARTITION BY patient_id ORDER BY i) AS spell
    FROM compared
)
SELECT patient_id, make_timestamp(min(i) * 10000000) AS spell_start,
       make_timestamp(max(i) * 10000000 + 300000000) AS spell_end,
       min(clinical_profile) AS clinical_profile, nullif(arg_min(coalesce(before, ''), i), '') AS previous_profile,
       count(*)::BIGINT AS windows, max(total_alerts)::BIGINT AS peak_alerts
FROM numbered GROUP BY patient_id, spell
