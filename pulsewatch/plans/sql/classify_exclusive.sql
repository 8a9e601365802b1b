-- Labels by the earlier rule set (110 bpm still normal) for usable deliveries, in DuckDB.
WITH usable AS (
    SELECT delivery_id,
           try_cast(json_extract_string(body, '$.heart_rate') AS INT) AS heart_rate,
           json_extract_string(body, '$.activity') AS activity
    FROM payloads
    WHERE coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.heart_rate')) IN ('BIGINT', 'UBIGINT') AND try_cast(try(json_extract_string(body, '$.heart_rate')) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
)
SELECT delivery_id, heart_rate, activity,
       CASE WHEN heart_rate < 50 THEN 'low_alert'
            WHEN heart_rate > 110 AND activity = 'rest' THEN 'critical_alert'
            WHEN heart_rate > 110 THEN 'high_alert'
            ELSE 'normal' END AS alert_status
FROM usable
