-- Patient summary straight from usable deliveries, in DuckDB.
WITH usable AS (
    SELECT delivery_id, received_at,
           CASE WHEN true THEN try(json_extract_string(body, '$.patient_id')) END AS patient_id,
           CASE WHEN true THEN try(json_extract_string(body, '$.device_id')) END AS device_id,
           CASE WHEN true THEN try(json_extract_string(body, '$.timestamp')) END AS timestamp,
           try_cast(json_extract_string(body, '$.heart_rate') AS INTEGER) AS heart_rate,
           CASE WHEN true THEN try(json_extract_string(body, '$.activity')) END AS activity,
           CASE WHEN true THEN try(json_extract_string(body, '$.alert_type')) END AS preset
    FROM payloads
    WHERE coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.heart_rate')) IN ('BIGINT', 'UBIGINT') AND try_cast(try(json_extract_string(body, '$.heart_rate')) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
), readings AS (
    SELECT delivery_id, received_at, patient_id, device_id, timestamp, heart_rate, activity,
           CASE WHEN heart_rate IS NULL THEN NULL
                WHEN heart_rate < 50 THEN 'low_alert'
                WHEN heart_rate >= 110 AND activity = 'rest' THEN 'critical_alert'
                WHEN heart_rate >= 110 THEN 'high_alert'
                ELSE 'normal' END AS alert_status,
           coalesce(preset, CASE WHEN heart_rate IS NULL THEN NULL
                WHEN heart_rate < 50 THEN 'low_alert'
                WHEN heart_rate >= 110 AND activity = 'rest' THEN 'critical_alert'
                WHEN heart_rate >= 110 THEN 'high_alert'
                ELSE 'normal' END) AS alert_type
    FROM usable
)
SELECT patient_id,
       avg(heart_rate) AS average_heart_rate,
       min(heart_rate) AS min_heart_rate,
       max(heart_rate) AS max_heart_rate,
       count(patient_id)::BIGINT AS total_readings,
       count(*) FILTER (WHERE alert_type = 'low_alert')::BIGINT AS low_alerts,
       count(*) FILTER (WHERE alert_type = 'high_alert')::BIGINT AS high_alerts,
       count(*) FILTER (WHERE alert_type = 'critical_alert')::BIGINT AS critical_alerts
FROM readings
GROUP BY patient_id
