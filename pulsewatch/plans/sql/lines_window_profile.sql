-- Window profiles from the stored lines, in DuckDB.
WITH lines AS (
    SELECT file_name, committed_at, line,
           coalesce(json_valid(line) AND try(json_type(line)) = 'OBJECT', false) AS ok
    FROM batch_lines
    WHERE NOT (starts_with(file_name, '.') OR starts_with(file_name, '_'))
      AND NOT regexp_full_match(line, '[ \t\n\r\f\x0B]*')
), readings AS (
    SELECT file_name, committed_at,
           CASE WHEN ok THEN try(json_extract_string(line, '$.patient_id')) END AS patient_id,
           CASE WHEN ok THEN try(json_extract_string(line, '$.device_id')) END AS device_id,
           CASE WHEN ok THEN try(json_extract_string(line, '$.timestamp')) END AS timestamp,
           CASE WHEN ok AND try(json_type(line, '$.heart_rate')) IN ('BIGINT', 'UBIGINT') THEN try_cast(try(json_extract_string(line, '$.heart_rate')) AS INTEGER) END AS heart_rate,
           CASE WHEN ok THEN try(json_extract_string(line, '$.activity')) END AS activity,
           CASE WHEN ok THEN try(json_extract_string(line, '$.alert_type')) END AS alert_type
    FROM lines
), timed AS (
    SELECT patient_id, heart_rate, alert_type, CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END AS t FROM readings
), expanded AS (
    SELECT patient_id, heart_rate, alert_type, (t // 10000000) * 10000000 - k * 10000000 AS ws
    FROM timed, range(30) AS r(k)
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
