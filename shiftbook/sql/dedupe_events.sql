-- First arrival of each event id among valid posts, with the number of other copies.
WITH p AS (
    SELECT CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at, body, strlen(body) AS nbytes,
           CASE WHEN strlen(body) <= 512000 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM webhook_posts
),
f AS (
    SELECT received_at, body, nbytes, is_obj,
           CASE WHEN is_obj THEN json_extract_string(body, '$.event_id') END AS event_id,
           CASE WHEN is_obj THEN upper(trim(json_extract_string(body, '$.event_type'))) END AS event_type,
           CASE WHEN is_obj THEN json_type(body, '$.order_id') END AS order_id_type,
           CASE WHEN is_obj THEN json_extract_string(body, '$.order_id') END AS order_id_text,
           CASE WHEN is_obj THEN json_extract_string(body, '$.merchant_id') END AS merchant_id,
           CASE WHEN is_obj THEN json_extract_string(body, '$.created_at') END AS created_text,
           CASE WHEN is_obj THEN json_extract_string(body, '$.timestamp') END AS ts_text
    FROM p
),
v AS (
    SELECT *,
           CASE WHEN nbytes > 512000 THEN 'oversize'
                WHEN NOT is_obj THEN 'not_json'
                WHEN event_id IS NULL THEN 'missing_event_id'
                WHEN order_id_type IS NULL OR order_id_type = 'NULL' THEN 'missing_order_id'
                WHEN event_type IS NULL THEN 'missing_event_type'
                WHEN merchant_id IS NULL THEN 'missing_merchant_id'
                WHEN NOT (order_id_type IN ('BIGINT', 'UBIGINT')
                          OR (order_id_type = 'VARCHAR' AND regexp_full_match(order_id_text, '[0-9]+'))) THEN 'bad_order_id'
                WHEN (created_text IS NOT NULL AND NOT (regexp_full_match(created_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})')
                                                       AND try_cast(created_text AS TIMESTAMPTZ) IS NOT NULL))
                  OR (ts_text IS NOT NULL AND NOT (regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})')
                                                  AND try_cast(ts_text AS TIMESTAMPTZ) IS NOT NULL)) THEN 'bad_timestamp'
           END AS reject_reason
    FROM f
)
SELECT event_id, received_at, body, count(*) OVER (PARTITION BY event_id) - 1 AS duplicates
FROM v
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, body) = 1
