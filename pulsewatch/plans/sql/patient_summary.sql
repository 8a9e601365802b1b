-- Cumulative statistics and alert counts per patient, in DuckDB.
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
