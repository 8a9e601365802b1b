-- Every stored file with its commit time, lines, readings and event-time range, in DuckDB.
WITH lines AS (
    SELECT file_name, committed_at, line,
           starts_with(file_name, '.') OR starts_with(file_name, '_') AS hidden,
           NOT (starts_with(file_name, '.') OR starts_with(file_name, '_'))
             AND NOT regexp_full_match(line, '[ \t\n\r\f\x0B]*') AS readable,
           coalesce(json_valid(line) AND try(json_type(line)) = 'OBJECT', false) AS ok
    FROM batch_lines
), timed AS (
    SELECT *, CASE WHEN readable THEN CASE WHEN regexp_full_match(CASE WHEN ok THEN try(json_extract_string(line, '$.timestamp')) END, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?') THEN epoch_us(try_cast(regexp_extract(CASE WHEN ok THEN try(json_extract_string(line, '$.timestamp')) END, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).d || 'T' || coalesce(nullif(regexp_extract(CASE WHEN ok THEN try(json_extract_string(line, '$.timestamp')) END, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).hm, ''), '00:00') || ':' || coalesce(nullif(regexp_extract(CASE WHEN ok THEN try(json_extract_string(line, '$.timestamp')) END, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).s, ''), '00') || regexp_extract(CASE WHEN ok THEN try(json_extract_string(line, '$.timestamp')) END, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).f || coalesce(nullif(regexp_extract(CASE WHEN ok THEN try(json_extract_string(line, '$.timestamp')) END, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['d', 'hm', 's', 'f', 'z']).z, ''), 'Z') AS TIMESTAMPTZ)) END END AS t FROM lines
)
SELECT file_name,
       max(committed_at) AS committed_at,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE readable)::BIGINT AS readings,
       make_timestamp(min(t)) AS first_event_time,
       make_timestamp(max(t)) AS last_event_time,
       bool_or(hidden) AS hidden
FROM timed
GROUP BY file_name
