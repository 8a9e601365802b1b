-- Stored lines with missing labels filled by the ingest rules, in DuckDB.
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
)
SELECT file_name, patient_id, device_id, timestamp, heart_rate, activity,
       coalesce(alert_type, CASE WHEN heart_rate IS NULL THEN NULL
                WHEN heart_rate < 50 THEN 'low_alert'
                WHEN heart_rate >= 110 AND activity = 'rest' THEN 'critical_alert'
                WHEN heart_rate >= 110 THEN 'high_alert'
                ELSE 'normal' END) AS alert_type,
       alert_type IS NULL AND heart_rate IS NOT NULL AS filled
FROM readings
