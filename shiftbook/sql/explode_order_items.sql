-- One row per item line of each order's latest usable document.
WITH latest AS (
    SELECT order_id, merchant_id, CAST(body AS JSON) AS d
    FROM (SELECT DISTINCT order_id, merchant_id, fetched_at, body FROM order_docs)
    WHERE json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT regexp_full_match(body, '\s*\{\s*\}\s*') AND NOT coalesce(CASE json_type(body, '$._api_error') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(body, '$._api_error') = 'true' WHEN 'VARCHAR' THEN json_extract_string(body, '$._api_error') <> '' WHEN 'ARRAY' THEN json_array_length(body, '$._api_error') > 0 WHEN 'OBJECT' THEN len(json_keys(body, '$._api_error')) > 0 ELSE try_cast(json_extract_string(body, '$._api_error') AS DOUBLE) <> 0 END, false) ELSE false END
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, body ASC) = 1
),
addr AS (
    SELECT order_id, merchant_id, d,
           CASE WHEN coalesce(CASE json_type(d, '$.delivery_address') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.delivery_address') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.delivery_address') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.delivery_address') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.delivery_address')) > 0 ELSE try_cast(json_extract_string(d, '$.delivery_address') AS DOUBLE) <> 0 END, false) THEN json_extract(d, '$.delivery_address')
                WHEN coalesce(CASE json_type(d, '$.deliveryAddress') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.deliveryAddress') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.deliveryAddress') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.deliveryAddress') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.deliveryAddress')) > 0 ELSE try_cast(json_extract_string(d, '$.deliveryAddress') AS DOUBLE) <> 0 END, false) THEN json_extract(d, '$.deliveryAddress') END AS a
    FROM latest
),
raw AS (
    SELECT order_id, merchant_id, d,
           try_cast(CASE WHEN coalesce(CASE json_type(a, '$.lat') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(a, '$.lat') = 'true' WHEN 'VARCHAR' THEN json_extract_string(a, '$.lat') <> '' WHEN 'ARRAY' THEN json_array_length(a, '$.lat') > 0 WHEN 'OBJECT' THEN len(json_keys(a, '$.lat')) > 0 ELSE try_cast(json_extract_string(a, '$.lat') AS DOUBLE) <> 0 END, false) THEN json_extract_string(a, '$.lat') WHEN coalesce(CASE json_type(a, '$.latitude') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(a, '$.latitude') = 'true' WHEN 'VARCHAR' THEN json_extract_string(a, '$.latitude') <> '' WHEN 'ARRAY' THEN json_array_length(a, '$.latitude') > 0 WHEN 'OBJECT' THEN len(json_keys(a, '$.latitude')) > 0 ELSE try_cast(json_extract_string(a, '$.latitude') AS DOUBLE) <> 0 END, false) THEN json_extract_string(a, '$.latitude') WHEN coalesce(CASE json_type(a, '$.latitud') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(a, '$.latitud') = 'true' WHEN 'VARCHAR' THEN json_extract_string(a, '$.latitud') <> '' WHEN 'ARRAY' THEN json_array_length(a, '$.latitud') > 0 WHEN 'OBJECT' THEN len(json_keys(a, '$.latitud')) > 0 ELSE try_cast(json_extract_string(a, '$.latitud') AS DOUBLE) <> 0 END, false) THEN json_extract_string(a, '$.latitud') END AS DOUBLE) AS lat,
           try_cast(CASE WHEN coalesce(CASE json_type(a, '$.lng') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(a, '$.lng') = 'true' WHEN 'VARCHAR' THEN json_extract_string(a, '$.lng') <> '' WHEN 'ARRAY' THEN json_array_length(a, '$.lng') > 0 WHEN 'OBJECT' THEN len(json_keys(a, '$.lng')) > 0 ELSE try_cast(json_extract_string(a, '$.lng') AS DOUBLE) <> 0 END, false) THEN json_extract_string(a, '$.lng') WHEN coalesce(CASE json_type(a, '$.longitude') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(a, '$.longitude') = 'true' WHEN 'VARCHAR' THEN json_extract_string(a, '$.longitude') <> '' WHEN 'ARRAY' THEN json_array_length(a, '$.longitude') > 0 WHEN 'OBJECT' THEN len(json_keys(a, '$.longitude')) > 0 ELSE try_cast(json_extract_string(a, '$.longitude') AS DOUBLE) <> 0 END, false) THEN json_extract_string(a, '$.longitude') WHEN coalesce(CASE json_type(a, '$.longitud') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(a, '$.longitud') = 'true' WHEN 'VARCHAR' THEN json_extract_string(a, '$.longitud') <> '' WHEN 'ARRAY' THEN json_array_length(a, '$.longitud') > 0 WHEN 'OBJECT' THEN len(json_keys(a, '$.longitud')) > 0 ELSE try_cast(json_extract_string(a, '$.longitud') AS DOUBLE) <> 0 END, false) THEN json_extract_string(a, '$.longitud') WHEN coalesce(CASE json_type(a, '$.lon') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(a, '$.lon') = 'true' WHEN 'VARCHAR' THEN json_extract_string(a, '$.lon') <> '' WHEN 'ARRAY' THEN json_array_length(a, '$.lon') > 0 WHEN 'OBJECT' THEN len(json_keys(a, '$.lon')) > 0 ELSE try_cast(json_extract_string(a, '$.lon') AS DOUBLE) <> 0 END, false) THEN json_extract_string(a, '$.lon') END AS DOUBLE) AS lng
    FROM addr
),
coords AS (
    SELECT order_id, merchant_id, d,
           CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lat END AS latitude,
           CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lng END AS longitude
    FROM raw
),
dist AS (
    SELECT c.order_id, c.merchant_id,
           CASE WHEN abs(c.latitude) <= 90 AND abs(c.longitude) <= 180 THEN
               CAST(round(2 * 6371 * atan2(sqrt(h), sqrt(1 - h)), 2) AS DECIMAL(10, 2)) END AS distance_km,
           CASE WHEN coalesce(m.distance_threshold_near, 0) = 0 THEN 2.0 ELSE m.distance_threshold_near END AS near_t,
           CASE WHEN coalesce(m.distance_threshold_medium, 0) = 0 THEN 5.0 ELSE m.distance_threshold_medium END AS medium_t
    FROM (SELECT c.*, pow(sin(radians(c.latitude - CAST(m.address_lat AS DOUBLE)) / 2), 2)
                      + cos(radians(CAST(m.address_lat AS DOUBLE))) * cos(radians(c.latitude))
                        * pow(sin(radians(c.longitude - CAST(m.address_lng AS DOUBLE)) / 2), 2) AS h
          FROM coords c LEFT JOIN merchants m USING (merchant_id)) c
    LEFT JOIN merchants m USING (merchant_id)
)
,
item_list AS (
    SELECT order_id, CASE WHEN coalesce(CASE json_type(d, '$.order_items') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.order_items') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.order_items') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.order_items') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.order_items')) > 0 ELSE try_cast(json_extract_string(d, '$.order_items') AS DOUBLE) <> 0 END, false) THEN json_extract(d, '$.order_items')
                          WHEN coalesce(CASE json_type(d, '$.items') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.items') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.items') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.items') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.items')) > 0 ELSE try_cast(json_extract_string(d, '$.items') AS DOUBLE) <> 0 END, false) THEN json_extract(d, '$.items') END AS lst
    FROM latest
),
flat AS (
    SELECT order_id, e.pos - 1 AS position, e.it AS it
    FROM item_list, unnest(CAST(lst AS JSON[])) WITH ORDINALITY AS e(it, pos)
    WHERE json_type(lst) = 'ARRAY'
)
SELECT order_id, CAST(position AS INTEGER) AS position,
       CASE WHEN json_type(it, '$.item_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(it, '$.item_id') AS BIGINT) WHEN json_type(it, '$.item_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(it, '$.item_id'), '[0-9]+') THEN try_cast(json_extract_string(it, '$.item_id') AS BIGINT) END AS item_id,
       json_extract_string(it, '$.name') AS name,
       json_extract_string(it, '$.category_name') AS category_name,
       CASE WHEN json_type(it, '$.quantity') IS NULL OR json_type(it, '$.quantity') = 'NULL' THEN 1
            ELSE CASE WHEN json_type(it, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(it, '$.quantity') AS INTEGER) WHEN json_type(it, '$.quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(it, '$.quantity'), '[0-9]+') THEN try_cast(json_extract_string(it, '$.quantity') AS INTEGER) END END AS quantity,
       coalesce(CASE WHEN json_type(it, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN CAST(try_cast(json_extract_string(it, '$.unit_price') AS DOUBLE) AS DECIMAL(10, 2)) END, CASE WHEN json_type(it, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN CAST(try_cast(json_extract_string(it, '$.price') AS DOUBLE) AS DECIMAL(10, 2)) END, 0) AS unit_price,
       coalesce(CASE WHEN json_type(it, '$.total_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN CAST(try_cast(json_extract_string(it, '$.total_price') AS DOUBLE) AS DECIMAL(10, 2)) END, CASE WHEN json_type(it, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN CAST(try_cast(json_extract_string(it, '$.price') AS DOUBLE) AS DECIMAL(10, 2)) END, 0) AS total_price
FROM flat
