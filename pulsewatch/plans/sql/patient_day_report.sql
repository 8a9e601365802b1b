-- Daily report per patient, in DuckDB.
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
), suspected AS (
    SELECT patient_id, ws // 86400000000 AS day, count(*) AS suspected_windows
    FROM (
        SELECT patient_id, ws
        FROM expanded
        GROUP BY patient_id, ws
        HAVING 2 * count(*) FILTER (WHERE alert_type IN ('low_alert', 'critical_alert'))
               > count(*) FILTER (WHERE alert_type IN ('low_alert', 'high_alert', 'critical_alert'))
    )
    WHERE ws // 86400000000 = (ws + 299999999) // 86400000000
    GROUP BY patient_id, day
), days AS (
    SELECT patient_id, t // 86400000000 AS day, count(*) AS readings,
           avg(heart_rate) FILTER (WHERE activity = 'rest' AND heart_rate BETWEEN 30 AND 250) AS resting_rate,
           count(*) FILTER (WHERE alert_type = 'low_alert') AS low_alerts,
           count(*) FILTER (WHERE alert_type = 'high_alert') AS high_alerts,
           count(*) FILTER (WHERE alert_type = 'critical_alert') AS critical_alerts
    FROM timed
    WHERE t IS NOT NULL
    GROUP BY patient_id, day
)
SELECT d.patient_id, DATE '1970-01-01' + d.day::INTEGER AS report_date, readings::BIGINT AS readings, resting_rate,
       (SELECT arg_max(e.resting_rate, e.day) FROM days e
        WHERE e.patient_id IS NOT DISTINCT FROM d.patient_id AND e.day < d.day AND e.resting_rate IS NOT NULL
       ) AS previous_resting_rate,
       low_alerts::BIGINT AS low_alerts, high_alerts::BIGINT AS high_alerts, critical_alerts::BIGINT AS critical_alerts,
       coalesce(suspected_windows, 0)::BIGINT AS suspected_windows
FROM days d LEFT JOIN suspected s ON s.patient_id IS NOT DISTINCT FROM d.patient_id AND s.day = d.day
