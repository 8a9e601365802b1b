-- Stored alert label against the label the ingest rules give, counted per pair, in DuckDB.
SELECT alert_type,
       CASE WHEN heart_rate IS NULL THEN NULL
            WHEN heart_rate < 50 THEN 'low_alert'
            WHEN heart_rate >= 110 AND activity = 'rest' THEN 'critical_alert'
            WHEN heart_rate >= 110 THEN 'high_alert'
            ELSE 'normal' END AS expected_alert_type,
       count(*)::BIGINT AS readings
FROM readings
GROUP BY ALL
