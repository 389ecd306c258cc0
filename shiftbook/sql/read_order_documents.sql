-- Latest usable vendor document per order, with distinct usable versions and failed fetches.
WITH d AS (
    SELECT DISTINCT order_id, merchant_id, CAST(timezone('UTC', fetched_at) AS TIMESTAMP) AS fetched_at, body FROM order_docs
),
u AS (
    SELECT *, json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT regexp_full_match(body, '\s*\{\s*\}\s*') AND NOT coalesce(CASE json_type(body, '$._api_error') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(body, '$._api_error') = 'true' WHEN 'VARCHAR' THEN json_extract_string(body, '$._api_error') <> '' WHEN 'ARRAY' THEN json_array_length(body, '$._api_error') > 0 WHEN 'OBJECT' THEN len(json_keys(body, '$._api_error')) > 0 ELSE try_cast(json_extract_string(body, '$._api_error') AS DOUBLE) <> 0 END, false) ELSE false END AS usable FROM d
),
pick AS (
    SELECT order_id, merchant_id, fetched_at, body FROM u WHERE usable
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, body ASC) = 1
),
last_any AS (
    SELECT order_id, merchant_id FROM u
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, body DESC) = 1
),
counts AS (
    SELECT order_id, count(DISTINCT body) FILTER (WHERE usable) AS versions, count(*) FILTER (WHERE NOT usable) AS failed_fetches
    FROM u GROUP BY ALL
)
SELECT c.order_id, coalesce(p.merchant_id, l.merchant_id) AS merchant_id, p.fetched_at, p.body, c.versions, c.failed_fetches
FROM counts c LEFT JOIN pick p USING (order_id) LEFT JOIN last_any l USING (order_id)
