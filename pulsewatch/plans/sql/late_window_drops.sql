-- Stored readings the watermarked stream treats as late, with the windows each misses, in DuckDB.
WITH timed AS (
    SELECT row_number() OVER () AS rid, file_name, committed_at, patient_id,
           epoch_us(committed_at) // 15000000 AS b, CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END AS t
    FROM readings
), marks AS (
    SELECT b, max(latest) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm
    FROM (SELECT b, max(t) AS latest FROM timed GROUP BY b)
), counted AS (
    SELECT rid, any_value(file_name) AS file_name, any_value(committed_at) AS committed_at,
           any_value(patient_id) AS patient_id, any_value(t) AS t, any_value(wm) AS wm,
           count(*) FILTER (WHERE (t // 10000000) * 10000000 - k * 10000000 + 300000000 <= wm)::INT AS windows_dropped
    FROM timed JOIN marks USING (b), range(30) AS r(k)
    WHERE t IS NOT NULL AND wm IS NOT NULL
    GROUP BY rid
)
SELECT file_name, committed_at, patient_id, make_timestamp(t) AS event_time, make_timestamp(wm) AS watermark, windows_dropped
FROM counted
WHERE windows_dropped > 0
