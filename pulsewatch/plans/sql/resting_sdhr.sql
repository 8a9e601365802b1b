-- Spread of the heart rate at rest per patient, in DuckDB.
WITH parsed AS (
        SELECT patient_id, heart_rate, activity, alert_type,
               regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$',
                              ['d', 'hm', 's', 'f', 'z']) AS g
        FROM readings
        WHERE regexp_full_match(timestamp, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?')
    ), timed AS (
        SELECT patient_id, heart_rate, activity, alert_type,
               epoch_us(try_cast(g.d || 'T' || coalesce(nullif(g.hm, ''), '00:00') || ':' || coalesce(nullif(g.s, ''), '00')
                                 || g.f || coalesce(nullif(g.z, ''), 'Z') AS TIMESTAMPTZ)) AS t
        FROM parsed
    ), expanded AS (
    SELECT *, (t // 10000000 - k) * 10000000 AS ws
    FROM timed, range(30) AS r(k)
    WHERE t IS NOT NULL
), spread AS (
    SELECT patient_id, stddev_samp(heart_rate) AS sdhr
    FROM expanded
    WHERE activity = 'rest' AND heart_rate BETWEEN 30 AND 250
    GROUP BY ws, patient_id
    HAVING count(*) >= 2
)
SELECT patient_id, count(*)::BIGINT AS rest_windows, avg(sdhr) AS average_sdhr, max(sdhr) AS highest_sdhr
FROM spread
GROUP BY patient_id
