-- Delay from event time to storage per commit hour, percentiles as the smallest delay whose
-- cumulative share reaches the level, in DuckDB.
WITH timed AS (
    SELECT make_timestamp(epoch_us(committed_at) // 3600000000 * 3600000000) AS commit_hour,
           (epoch_us(committed_at) - CASE WHEN regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END) / 1000000.0 AS delay
    FROM readings
), ranked AS (
    SELECT commit_hour, delay,
           CASE WHEN delay IS NOT NULL THEN cume_dist() OVER (PARTITION BY commit_hour, delay IS NULL ORDER BY delay) END AS share
    FROM timed
)
SELECT commit_hour,
       count(*)::BIGINT AS readings,
       count(delay)::BIGINT AS timed_readings,
       min(delay) FILTER (WHERE share >= 0.5) AS median_delay_s,
       min(delay) FILTER (WHERE share >= 0.95) AS p95_delay_s,
       max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 600)::BIGINT AS beyond_watermark
FROM ranked
GROUP BY commit_hour
