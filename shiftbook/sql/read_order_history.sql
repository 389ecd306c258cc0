-- Distinct (store window, order id) entries over all vendor pages, status from the latest page.
WITH pages AS (
    SELECT DISTINCT merchant_id, window_start, window_end, page, fetched_at, body FROM history_pages
),
lists AS (
    SELECT merchant_id, window_start, window_end, page, fetched_at,
           CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON[])
                WHEN json_type(body, '$.orders') = 'ARRAY' AND json_array_length(body, '$.orders') > 0
                    THEN CAST(json_extract(body, '$.orders') AS JSON[])
                WHEN json_type(body, '$.data') = 'ARRAY' THEN CAST(json_extract(body, '$.data') AS JSON[])
           END AS entries
    FROM pages
    WHERE json_valid(body)
),
flat AS (
    SELECT merchant_id, window_start, window_end, page, fetched_at, e.entry AS entry, e.pos AS pos
    FROM lists, unnest(entries) WITH ORDINALITY AS e(entry, pos)
),
typed AS (
    SELECT merchant_id, window_start, window_end, page, fetched_at, pos,
           CASE WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(entry, '$.id') AS BIGINT)
                WHEN json_type(entry, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(entry, '$.id'), '[0-9]+')
                    THEN CAST(json_extract_string(entry, '$.id') AS BIGINT) END AS order_id,
           json_extract_string(entry, '$.status') AS status
    FROM flat
)
SELECT merchant_id, CAST(timezone('UTC', window_start) AS TIMESTAMP) AS window_start,
       CAST(timezone('UTC', window_end) AS TIMESTAMP) AS window_end, order_id, status
FROM typed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id, window_start, window_end, order_id
                           ORDER BY fetched_at DESC, page DESC, pos ASC) = 1
