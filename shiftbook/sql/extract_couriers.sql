-- Courier and route of each order from its latest usable dashboard document.
WITH docs AS (
    SELECT order_id, CAST(timezone('UTC', fetched_at) AS TIMESTAMP) AS fetched_at, body
    FROM dashboard_docs
    WHERE json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT regexp_full_match(body, '\s*\{\s*\}\s*') AND NOT coalesce(CASE json_type(body, '$._api_error') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(body, '$._api_error') = 'true' WHEN 'VARCHAR' THEN json_extract_string(body, '$._api_error') <> '' WHEN 'ARRAY' THEN json_array_length(body, '$._api_error') > 0 WHEN 'OBJECT' THEN len(json_keys(body, '$._api_error')) > 0 ELSE try_cast(json_extract_string(body, '$._api_error') AS DOUBLE) <> 0 END, false) ELSE false END
),
latest AS (
    SELECT order_id, body,
           CASE WHEN coalesce(CASE json_type(body, '$.data') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(body, '$.data') = 'true' WHEN 'VARCHAR' THEN json_extract_string(body, '$.data') <> '' WHEN 'ARRAY' THEN json_array_length(body, '$.data') > 0 WHEN 'OBJECT' THEN len(json_keys(body, '$.data')) > 0 ELSE try_cast(json_extract_string(body, '$.data') AS DOUBLE) <> 0 END, false) THEN json_extract(body, '$.data')
                WHEN coalesce(CASE json_type(body, '$.order') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(body, '$.order') = 'true' WHEN 'VARCHAR' THEN json_extract_string(body, '$.order') <> '' WHEN 'ARRAY' THEN json_array_length(body, '$.order') > 0 WHEN 'OBJECT' THEN len(json_keys(body, '$.order')) > 0 ELSE try_cast(json_extract_string(body, '$.order') AS DOUBLE) <> 0 END, false) THEN json_extract(body, '$.order')
                ELSE CAST(body AS JSON) END AS core
    FROM docs
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, body ASC) = 1
),
men AS (
    SELECT order_id, body, json_extract(core, '$.delivery_man') AS man, json_extract(core, '$.delivery_route') AS route
    FROM latest
)
SELECT order_id,
       CASE WHEN json_type(man, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(man, '$.id') AS INTEGER) WHEN json_type(man, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(man, '$.id'), '[0-9]+') THEN try_cast(json_extract_string(man, '$.id') AS INTEGER) END AS delivery_man_id,
       json_extract_string(man, '$.name') AS delivery_man_name,
       CASE WHEN coalesce(CASE json_type(man, '$.phone_number') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(man, '$.phone_number') = 'true' WHEN 'VARCHAR' THEN json_extract_string(man, '$.phone_number') <> '' WHEN 'ARRAY' THEN json_array_length(man, '$.phone_number') > 0 WHEN 'OBJECT' THEN len(json_keys(man, '$.phone_number')) > 0 ELSE try_cast(json_extract_string(man, '$.phone_number') AS DOUBLE) <> 0 END, false) THEN json_extract_string(man, '$.phone_number')
            WHEN coalesce(CASE json_type(man, '$.phone') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(man, '$.phone') = 'true' WHEN 'VARCHAR' THEN json_extract_string(man, '$.phone') <> '' WHEN 'ARRAY' THEN json_array_length(man, '$.phone') > 0 WHEN 'OBJECT' THEN len(json_keys(man, '$.phone')) > 0 ELSE try_cast(json_extract_string(man, '$.phone') AS DOUBLE) <> 0 END, false) THEN json_extract_string(man, '$.phone') END AS delivery_man_phone,
       CASE WHEN coalesce(CASE json_type(route, '$.id') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(route, '$.id') = 'true' WHEN 'VARCHAR' THEN json_extract_string(route, '$.id') <> '' WHEN 'ARRAY' THEN json_array_length(route, '$.id') > 0 WHEN 'OBJECT' THEN len(json_keys(route, '$.id')) > 0 ELSE try_cast(json_extract_string(route, '$.id') AS DOUBLE) <> 0 END, false) THEN json_extract_string(route, '$.id') END AS delivery_route
FROM men
