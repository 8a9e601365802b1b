-- Window profiles over stand-in readings mapped from the events table, in DuckDB.
WITH mapped AS (
    SELECT 'p' || printf('%04d', user_id + 1) AS patient_id,
           (1704067200 + floor(((epoch_us(ts) // 1000000) - 1704067200) / 720))::BIGINT * 1000000 AS t,
           floor(value)::INT + 40 AS heart_rate,
           CASE event_type WHEN 'click' THEN 'walking' WHEN 'purchase' THEN 'running' WHEN 'signup' THEN 'sleeping'
                           WHEN 'view' THEN 'rest' WHEN 'error' THEN 'rest' END AS activity
    FROM events
), labelled AS (
    SELECT patient_id, t, heart_rate,
           CASE WHEN heart_rate IS NULL THEN NULL
                WHEN heart_rate < 50 THEN 'low_alert'
                WHEN heart_rate >= 110 AND activity = 'rest' THEN 'critical_alert'
                WHEN heart_rate >= 110 THEN 'high_alert'
                ELSE 'normal' END AS alert_type
    FROM mapped
), expanded AS (
    SELECT patient_id, heart_rate, alert_type, (t // 10000000) * 10000000 - k * 10000000 AS ws
    FROM labelled, range(30) AS r(k)
    WHERE t IS NOT NULL
)
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(ws + 300000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       patient_id,
       avg(heart_rate) AS average_heart_rate,
       stddev_samp(heart_rate) AS sdhr,
       count(patient_id)::BIGINT AS total_readings,
       count(*) FILTER (WHERE alert_type IN ('low_alert', 'high_alert', 'critical_alert'))::BIGINT AS total_alerts,
       CASE WHEN count(*) FILTER (WHERE alert_type IN ('low_alert', 'high_alert', 'critical_alert')) = 0 THEN 'STABLE'
            WHEN count(*) FILTER (WHERE alert_type IN ('low_alert', 'critical_alert'))
                 / count(*) FILTER (WHERE alert_type IN ('low_alert', 'high_alert', 'critical_alert')) > 0.5
            THEN 'ARRHYTHMIA SUSPECTED'
            ELSE 'PHYSIOLOGICAL EXERTION' END AS clinical_profile
FROM expanded
GROUP BY ws, patient_id
