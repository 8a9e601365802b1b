-- Compaction changes no row: the readings as stored, in DuckDB.
SELECT patient_id, device_id, timestamp, heart_rate, activity, alert_type, file_name, committed_at
FROM readings
