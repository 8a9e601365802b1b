-- Usable deliveries as enriched readings, the body labelled by the same text rules, in DuckDB.
WITH usable AS (
    SELECT delivery_id, received_at,
           CASE WHEN true THEN try(json_extract_string(body, '$.patient_id')) END AS patient_id,
           CASE WHEN true THEN try(json_extract_string(body, '$.device_id')) END AS device_id,
           CASE WHEN true THEN try(json_extract_string(body, '$.timestamp')) END AS timestamp,
           try_cast(json_extract_string(body, '$.heart_rate') AS INTEGER) AS heart_rate,
           CASE WHEN true THEN try(json_extract_string(body, '$.activity')) END AS activity,
           CASE WHEN true THEN try(json_extract_string(body, '$.alert_type')) END AS preset,
           list_contains(json_keys(body), 'alert_type') AS has_label,
           body
    FROM payloads
    WHERE coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.heart_rate')) IN ('BIGINT', 'UBIGINT') AND try_cast(try(json_extract_string(body, '$.heart_rate')) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
), labelled AS (
    SELECT *, CASE WHEN heart_rate IS NULL THEN NULL
                WHEN heart_rate < 50 THEN 'low_alert'
                WHEN heart_rate >= 110 AND activity = 'rest' THEN 'critical_alert'
                WHEN heart_rate >= 110 THEN 'high_alert'
                ELSE 'normal' END AS alert_status FROM usable
), enriched AS (
    SELECT delivery_id, received_at, patient_id, device_id, timestamp, heart_rate, activity, alert_status,
           coalesce(preset, alert_status) AS alert_type,
           regexp_replace(
               CASE WHEN preset IS NOT NULL THEN body
                    WHEN NOT has_label THEN '{"alert_type":"' || alert_status || '",'
                                            || substr(regexp_replace(body, '^\s+', ''), 2)
                    ELSE regexp_replace(body, '"alert_type"(\s*):(\s*)null', '"alert_type"\1:\2"' || alert_status || '"', 'g')
               END, '[\r\n]+', ' ', 'g') AS body
    FROM labelled
)
SELECT * FROM enriched
