-- Gaps of over two minutes between a device's consecutive readings in event time, in DuckDB.
WITH timed AS (
    SELECT device_id, patient_id, CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END AS t
    FROM readings
    WHERE device_id IS NOT NULL
), paired AS (
    SELECT device_id, patient_id, t, lag(t) OVER (PARTITION BY device_id ORDER BY t, patient_id NULLS FIRST) AS prev
    FROM timed
    WHERE t IS NOT NULL
)
SELECT device_id, patient_id, make_timestamp(prev) AS gap_start, make_timestamp(t) AS gap_end,
       (t - prev) / 1000000.0 AS gap_seconds
FROM paired
WHERE t - prev > 120000000
