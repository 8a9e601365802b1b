-- Per 15-second commit interval: rows read, windows changed and windows closed, in DuckDB.
WITH timed AS (
    SELECT patient_id, heart_rate, alert_type, epoch_us(committed_at) // 15000000 AS b,
           CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END AS t
    FROM readings
), marks AS (
    SELECT b, n, max(latest) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm,
           max(latest) OVER (ORDER BY b) - 600000000 AS after
    FROM (SELECT b, max(t) AS latest, count(*) AS n FROM timed GROUP BY b)
), changed AS (
    SELECT DISTINCT b, patient_id, (t // 10000000) * 10000000 - k * 10000000 + 300000000 AS we
    FROM timed JOIN marks USING (b), range(30) AS r(k)
    WHERE t IS NOT NULL AND (wm IS NULL OR (t // 10000000) * 10000000 - k * 10000000 + 300000000 > wm)
), closings AS (
    SELECT we, (SELECT min(b) FROM marks WHERE after >= we) AS b
    FROM (SELECT DISTINCT we, patient_id FROM changed)
)
SELECT make_timestamp(b * 15000000) AS batch_start, n::BIGINT AS rows_read,
       coalesce(c.n_changed, 0)::BIGINT AS windows_changed, coalesce(d.n_closed, 0)::BIGINT AS windows_closed
FROM marks LEFT JOIN (SELECT b, count(*) AS n_changed FROM changed GROUP BY b) c USING (b)
LEFT JOIN (SELECT b, count(*) AS n_closed FROM closings GROUP BY b) d USING (b)
