-- Bodies delivered more than once, with the span between first and last arrival, in DuckDB.
SELECT body,
       count(*)::BIGINT AS deliveries,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1000000.0 AS span_seconds
FROM payloads
GROUP BY body
HAVING count(*) > 1
