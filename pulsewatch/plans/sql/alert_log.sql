-- One WARN row per non-normal usable delivery, in DuckDB.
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
SELECT delivery_id, received_at,
       make_timestamp(CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END) AS event_time,
       patient_id,
       'WARN' AS level,
       '[DEMO ALERT] Paziente: ' || coalesce(patient_id, '') || ' | Battito: ' || coalesce(heart_rate::VARCHAR, '')
         || ' | Stato: ' || coalesce(alert_status, '') || ' | Attività: ' || coalesce(activity, '') AS message
FROM readings
WHERE alert_status <> 'normal'
