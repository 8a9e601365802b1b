-- Per patient, readings the shared watermark turned away and its lead over the latest reading, in DuckDB.
WITH timed AS (
    SELECT row_number() OVER () AS rid, patient_id, epoch_us(committed_at) // 15000000 AS b, CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END AS t
    FROM readings
), marks AS (
    SELECT b, max(latest) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm
    FROM (SELECT b, max(t) AS latest FROM timed GROUP BY b)
), dropped AS (
    SELECT rid, any_value(patient_id) AS patient_id, any_value(t) AS t,
           count(*) FILTER (WHERE wm IS NOT NULL AND (t // 10000000) * 10000000 - k * 10000000 + 300000000 <= wm) AS windows_dropped
    FROM timed JOIN marks USING (b), range(30) AS r(k)
    WHERE t IS NOT NULL
    GROUP BY rid
), closing AS (
    SELECT max(t) - 600000000 AS final_wm FROM timed
)
SELECT patient_id,
       count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE windows_dropped > 0)::BIGINT AS late_readings,
       count(*) FILTER (WHERE windows_dropped = 30)::BIGINT AS dropped_readings,
       make_timestamp(max(t)) AS latest_event_time,
       (any_value(final_wm) - max(t)) / 1000000.0 AS watermark_lead_s
FROM dropped, closing
GROUP BY patient_id
