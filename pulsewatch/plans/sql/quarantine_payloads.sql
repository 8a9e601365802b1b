-- Deliveries ingest rejects, with the reason, in DuckDB.
SELECT delivery_id, received_at, body,
       CASE WHEN NOT (json_valid(body) AND try(json_type(body)) = 'OBJECT') THEN 'not_object'
            ELSE 'no_integer_rate' END AS reason
FROM payloads
WHERE NOT (coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.heart_rate')) IN ('BIGINT', 'UBIGINT') AND try_cast(try(json_extract_string(body, '$.heart_rate')) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
