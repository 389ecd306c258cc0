-- Typed order fields of each order's latest usable vendor document, by the alias rules.
WITH latest AS (
    SELECT order_id, CAST(body AS JSON) AS d
    FROM (SELECT DISTINCT order_id, merchant_id, fetched_at, body FROM order_docs)
    WHERE json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT regexp_full_match(body, '\s*\{\s*\}\s*') AND NOT coalesce(CASE json_type(body, '$._api_error') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(body, '$._api_error') = 'true' WHEN 'VARCHAR' THEN json_extract_string(body, '$._api_error') <> '' WHEN 'ARRAY' THEN json_array_length(body, '$._api_error') > 0 WHEN 'OBJECT' THEN len(json_keys(body, '$._api_error')) > 0 ELSE try_cast(json_extract_string(body, '$._api_error') AS DOUBLE) <> 0 END, false) ELSE false END
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, body ASC) = 1
),
parts AS (
    SELECT order_id, d,
           CASE WHEN coalesce(CASE json_type(d, '$.id') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.id') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.id') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.id') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.id')) > 0 ELSE try_cast(json_extract_string(d, '$.id') AS DOUBLE) <> 0 END, false) THEN json_extract_string(d, '$.id') END AS uid,
           CASE WHEN coalesce(CASE json_type(d, '$.client') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.client') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.client') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.client') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.client')) > 0 ELSE try_cast(json_extract_string(d, '$.client') AS DOUBLE) <> 0 END, false) THEN json_extract(d, '$.client')
                WHEN coalesce(CASE json_type(d, '$.customer') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.customer') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.customer') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.customer') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.customer')) > 0 ELSE try_cast(json_extract_string(d, '$.customer') AS DOUBLE) <> 0 END, false) THEN json_extract(d, '$.customer') END AS c,
           CASE WHEN coalesce(CASE json_type(d, '$.delivery_address') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.delivery_address') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.delivery_address') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.delivery_address') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.delivery_address')) > 0 ELSE try_cast(json_extract_string(d, '$.delivery_address') AS DOUBLE) <> 0 END, false) THEN json_extract(d, '$.delivery_address')
                WHEN coalesce(CASE json_type(d, '$.deliveryAddress') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.deliveryAddress') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.deliveryAddress') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.deliveryAddress') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.deliveryAddress')) > 0 ELSE try_cast(json_extract_string(d, '$.deliveryAddress') AS DOUBLE) <> 0 END, false) THEN json_extract(d, '$.deliveryAddress') END AS a
    FROM latest
)
SELECT order_id, uid,
       CASE WHEN json_type(d, '$.display_id') IS NULL OR json_type(d, '$.display_id') = 'NULL' THEN right(uid, 4)
            ELSE json_extract_string(d, '$.display_id') END AS display_id,
       CASE WHEN json_type(d, '$.order_type') IS NULL THEN 'delivery' ELSE json_extract_string(d, '$.order_type') END AS order_type,
       CASE WHEN coalesce(CASE json_type(d, '$.sales_channel') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.sales_channel') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.sales_channel') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.sales_channel') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.sales_channel')) > 0 ELSE try_cast(json_extract_string(d, '$.sales_channel') AS DOUBLE) <> 0 END, false) THEN json_extract_string(d, '$.sales_channel') ELSE 'app_proprio' END AS sales_channel,
       CASE WHEN coalesce(CASE json_type(d, '$.status') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.status') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.status') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.status') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.status')) > 0 ELSE try_cast(json_extract_string(d, '$.status') AS DOUBLE) <> 0 END, false) THEN replace(lower(json_extract_string(d, '$.status')), ' ', '_') ELSE 'pending' END AS status,
       CASE WHEN NOT coalesce(CASE json_type(d, '$.created_at') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.created_at') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.created_at') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.created_at') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.created_at')) > 0 ELSE try_cast(json_extract_string(d, '$.created_at') AS DOUBLE) <> 0 END, false) THEN NULL
            WHEN regexp_full_match(json_extract_string(d, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})')
                THEN CAST(timezone('UTC', try_cast(json_extract_string(d, '$.created_at') AS TIMESTAMPTZ)) AS TIMESTAMP)
            WHEN regexp_full_match(json_extract_string(d, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
                THEN try_cast(json_extract_string(d, '$.created_at') AS TIMESTAMP) + INTERVAL 3 HOUR END AS created_at,
       json_extract_string(d, '$.cancellation_reason') AS cancellation_reason,
       CASE WHEN json_type(d, '$.total') IS NOT NULL THEN CASE WHEN json_type(d, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN CAST(try_cast(json_extract_string(d, '$.total') AS DOUBLE) AS DECIMAL(10, 2)) END
            WHEN json_type(d, '$.final_value') IS NOT NULL THEN CASE WHEN json_type(d, '$.final_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN CAST(try_cast(json_extract_string(d, '$.final_value') AS DOUBLE) AS DECIMAL(10, 2)) END
            ELSE CAST(0 AS DECIMAL(10, 2)) END AS total_value,
       CASE WHEN json_type(d, '$.delivery_fee') IS NOT NULL THEN CASE WHEN json_type(d, '$.delivery_fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN CAST(try_cast(json_extract_string(d, '$.delivery_fee') AS DOUBLE) AS DECIMAL(10, 2)) END
            ELSE CAST(0 AS DECIMAL(10, 2)) END AS delivery_fee,
       CASE WHEN json_type(c, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(c, '$.id') AS BIGINT) WHEN json_type(c, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(c, '$.id'), '[0-9]+') THEN try_cast(json_extract_string(c, '$.id') AS BIGINT) END AS customer_id,
       CASE WHEN coalesce(CASE json_type(c, '$.name') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(c, '$.name') = 'true' WHEN 'VARCHAR' THEN json_extract_string(c, '$.name') <> '' WHEN 'ARRAY' THEN json_array_length(c, '$.name') > 0 WHEN 'OBJECT' THEN len(json_keys(c, '$.name')) > 0 ELSE try_cast(json_extract_string(c, '$.name') AS DOUBLE) <> 0 END, false) THEN json_extract_string(c, '$.name') WHEN coalesce(CASE json_type(c, '$.fullName') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(c, '$.fullName') = 'true' WHEN 'VARCHAR' THEN json_extract_string(c, '$.fullName') <> '' WHEN 'ARRAY' THEN json_array_length(c, '$.fullName') > 0 WHEN 'OBJECT' THEN len(json_keys(c, '$.fullName')) > 0 ELSE try_cast(json_extract_string(c, '$.fullName') AS DOUBLE) <> 0 END, false) THEN json_extract_string(c, '$.fullName') END AS customer_name,
       CASE WHEN coalesce(CASE json_type(c, '$.telephone') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(c, '$.telephone') = 'true' WHEN 'VARCHAR' THEN json_extract_string(c, '$.telephone') <> '' WHEN 'ARRAY' THEN json_array_length(c, '$.telephone') > 0 WHEN 'OBJECT' THEN len(json_keys(c, '$.telephone')) > 0 ELSE try_cast(json_extract_string(c, '$.telephone') AS DOUBLE) <> 0 END, false) THEN json_extract_string(c, '$.telephone') WHEN coalesce(CASE json_type(c, '$.phone') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(c, '$.phone') = 'true' WHEN 'VARCHAR' THEN json_extract_string(c, '$.phone') <> '' WHEN 'ARRAY' THEN json_array_length(c, '$.phone') > 0 WHEN 'OBJECT' THEN len(json_keys(c, '$.phone')) > 0 ELSE try_cast(json_extract_string(c, '$.phone') AS DOUBLE) <> 0 END, false) THEN json_extract_string(c, '$.phone') WHEN coalesce(CASE json_type(c, '$.cellphone') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(c, '$.cellphone') = 'true' WHEN 'VARCHAR' THEN json_extract_string(c, '$.cellphone') <> '' WHEN 'ARRAY' THEN json_array_length(c, '$.cellphone') > 0 WHEN 'OBJECT' THEN len(json_keys(c, '$.cellphone')) > 0 ELSE try_cast(json_extract_string(c, '$.cellphone') AS DOUBLE) <> 0 END, false) THEN json_extract_string(c, '$.cellphone') END AS customer_phone,
       CASE WHEN json_type(c, '$.orders_count') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(c, '$.orders_count') AS INTEGER) WHEN json_type(c, '$.orders_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(c, '$.orders_count'), '[0-9]+') THEN try_cast(json_extract_string(c, '$.orders_count') AS INTEGER) END AS customer_orders_count,
       json_extract_string(a, '$.neighborhood') AS delivery_neighborhood,
       json_extract_string(a, '$.city') AS delivery_city,
       CASE WHEN coalesce(CASE json_type(d, '$.order_items') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.order_items') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.order_items') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.order_items') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.order_items')) > 0 ELSE try_cast(json_extract_string(d, '$.order_items') AS DOUBLE) <> 0 END, false) THEN coalesce(CASE WHEN json_type(d, '$.order_items') = 'ARRAY' THEN CAST(json_array_length(d, '$.order_items') AS INTEGER) END, 0) WHEN coalesce(CASE json_type(d, '$.items') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.items') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.items') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.items') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.items')) > 0 ELSE try_cast(json_extract_string(d, '$.items') AS DOUBLE) <> 0 END, false) THEN coalesce(CASE WHEN json_type(d, '$.items') = 'ARRAY' THEN CAST(json_array_length(d, '$.items') AS INTEGER) END, 0) ELSE 0 END AS n_items,
       CASE WHEN coalesce(CASE json_type(d, '$.payment_values') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.payment_values') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.payment_values') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.payment_values') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.payment_values')) > 0 ELSE try_cast(json_extract_string(d, '$.payment_values') AS DOUBLE) <> 0 END, false) THEN coalesce(CASE WHEN json_type(d, '$.payment_values') = 'ARRAY' THEN CAST(json_array_length(d, '$.payment_values') AS INTEGER) END, 0) WHEN coalesce(CASE json_type(d, '$.payments') WHEN 'NULL' THEN false WHEN 'BOOLEAN' THEN json_extract_string(d, '$.payments') = 'true' WHEN 'VARCHAR' THEN json_extract_string(d, '$.payments') <> '' WHEN 'ARRAY' THEN json_array_length(d, '$.payments') > 0 WHEN 'OBJECT' THEN len(json_keys(d, '$.payments')) > 0 ELSE try_cast(json_extract_string(d, '$.payments') AS DOUBLE) <> 0 END, false) THEN coalesce(CASE WHEN json_type(d, '$.payments') = 'ARRAY' THEN CAST(json_array_length(d, '$.payments') AS INTEGER) END, 0) ELSE 0 END AS n_payments
FROM parts
