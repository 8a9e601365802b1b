-- Arrival bin, batch and line of each usable delivery, in DuckDB.
WITH usable AS (
    SELECT delivery_id, received_at, epoch_us(received_at) // 10000000 * 10000000 AS bin
    FROM payloads
    WHERE coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.heart_rate')) IN ('BIGINT', 'UBIGINT') AND try_cast(try(json_extract_string(body, '$.heart_rate')) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
), ranked AS (
    SELECT delivery_id, bin, row_number() OVER (PARTITION BY bin ORDER BY received_at, delivery_id) - 1 AS rn
    FROM usable
)
SELECT delivery_id, make_timestamp(bin) AS bin_start, (rn // 20)::INT AS batch_no, (rn % 20 + 1)::INT AS position
FROM ranked
