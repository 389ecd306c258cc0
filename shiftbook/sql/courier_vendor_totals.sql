-- Vendor's order total per courier and store window: sum of quantities (absent or null count 0).
WITH latest AS (
    SELECT merchant_id, window_start, window_end,
           CAST(json_extract(body, '$.id') AS BIGINT) AS courier_id, body
    FROM courier_summaries
    QUALIFY row_number() OVER (PARTITION BY merchant_id, window_start, window_end, CAST(json_extract(body, '$.id') AS BIGINT)
                               ORDER BY fetched_at DESC, position ASC) = 1
),
entries AS (
    SELECT l.merchant_id, l.window_start, l.window_end, l.courier_id,
           unnest(coalesce(CAST(json_extract(l.body, '$.summary_by_order_status') AS JSON[]), [])) AS e
    FROM latest l
)
SELECT l.merchant_id, CAST(timezone('UTC', l.window_start) AS TIMESTAMP) AS window_start,
       CAST(timezone('UTC', l.window_end) AS TIMESTAMP) AS window_end, l.courier_id,
       CAST(coalesce(sum(try_cast(json_extract_string(e.e, '$.quantity') AS BIGINT)), 0) AS BIGINT) AS vendor_total
FROM latest l
LEFT JOIN entries e USING (merchant_id, window_start, window_end, courier_id)
GROUP BY ALL
