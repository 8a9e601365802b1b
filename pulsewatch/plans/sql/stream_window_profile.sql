-- Window profiles the watermarked stream holds after all stored files, micro-batches being
-- 15-second commit intervals, in DuckDB.
WITH timed AS (
    SELECT patient_id, heart_rate, alert_type, epoch_us(committed_at) // 15000000 AS b,
           CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END AS t
    FROM readings
), marks AS (
    SELECT b, max(latest) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm
    FROM (SELECT b, max(t) AS latest FROM timed GROUP BY b)
), expanded AS (
    SELECT patient_id, heart_rate, alert_type, (t // 10000000) * 10000000 - k * 10000000 AS ws
    FROM timed JOIN marks USING (b), range(30) AS r(k)
    WHERE t IS NOT NULL AND (wm IS NULL OR (t // 10000000) * 10000000 - k * 10000000 + 300000000 > wm)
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
