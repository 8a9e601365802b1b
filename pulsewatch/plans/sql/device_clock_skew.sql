-- Per device, readings stamped after their storage time and the largest lead and lag, in DuckDB.
WITH timed AS (
    SELECT device_id, (CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END - epoch_us(committed_at)) / 1000000.0 AS lead
    FROM readings
)
SELECT device_id,
       count(*)::BIGINT AS timed_readings,
       count(*) FILTER (WHERE lead > 0)::BIGINT AS ahead_readings,
       max(lead) AS max_lead_s,
       -min(lead) AS max_lag_s
FROM timed
WHERE lead IS NOT NULL
GROUP BY device_id
