-- Distinct (store window, courier, order) pairs with the first position in the courier's latest list.
WITH flat AS (
    SELECT merchant_id, window_start, window_end, courier_id, fetched_at, e.pos - 1 AS pos,
           CASE WHEN json_type(e.entry, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(e.entry, '$.id') AS BIGINT) WHEN json_type(e.entry, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e.entry, '$.id'), '[0-9]+') THEN try_cast(json_extract_string(e.entry, '$.id') AS BIGINT) END AS order_id
    FROM courier_order_lists, unnest(CAST(body AS JSON[])) WITH ORDINALITY AS e(entry, pos)
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
latest AS (
    SELECT merchant_id, window_start, window_end, courier_id, max(fetched_at) AS latest_at
    FROM flat GROUP BY ALL
)
SELECT f.merchant_id, CAST(timezone('UTC', f.window_start) AS TIMESTAMP) AS window_start,
       CAST(timezone('UTC', f.window_end) AS TIMESTAMP) AS window_end, f.courier_id, f.order_id,
       CAST(min(CASE WHEN f.fetched_at = l.latest_at THEN f.pos END) AS INTEGER) AS list_position
FROM flat f JOIN latest l USING (merchant_id, window_start, window_end, courier_id)
WHERE f.order_id IS NOT NULL
GROUP BY ALL
