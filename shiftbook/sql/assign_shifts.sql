-- Shifts at 2025-03-31 01:00 UTC: one per store and business day with opening and closing.
WITH params AS (
    SELECT TIMESTAMP '2025-03-31 01:00:00' AS as_of
),
posts AS (
    SELECT CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received_at, body,
           CASE WHEN strlen(body) <= 512000 AND json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END END AS j
    FROM webhook_posts
),
fields AS (
    SELECT received_at, body, j,
           json_extract_string(j, '$.event_id') AS event_id,
           upper(trim(json_extract_string(j, '$.event_type'))) AS event_type,
           json_type(j, '$.order_id') AS order_id_type,
           CASE WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.order_id') AS BIGINT)
                WHEN json_type(j, '$.order_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.order_id'), '[0-9]+')
                    THEN CAST(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id,
           json_extract_string(j, '$.merchant_id') AS merchant_id,
           json_extract_string(j, '$.created_at') AS created_text,
           json_extract_string(j, '$.timestamp') AS ts_text,
           json_extract_string(j, '$.order_status') AS order_status,
           json_extract_string(j, '$.new_status') AS new_status
    FROM posts
    WHERE j IS NOT NULL
),
valid AS (
    SELECT * FROM fields
    WHERE event_id IS NOT NULL AND order_id_type IS NOT NULL AND order_id_type <> 'NULL'
      AND event_type IS NOT NULL AND merchant_id IS NOT NULL AND order_id IS NOT NULL
      AND (created_text IS NULL OR (regexp_full_match(created_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})')
                                    AND try_cast(created_text AS TIMESTAMPTZ) IS NOT NULL))
      AND (ts_text IS NULL OR (regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})')
                               AND try_cast(ts_text AS TIMESTAMPTZ) IS NOT NULL))
),
deduped AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, body) = 1
),
routed AS (
    SELECT event_id, order_id, merchant_id, received_at,
           CASE WHEN event_type = 'ORDER_CREATED' THEN 'create'
                WHEN event_type = 'ORDER_STATUS_UPDATED' AND coalesce(st, '') <> '' THEN 'update'
                WHEN event_type = 'ORDER_STATUS_UPDATED' THEN 'noop'
                ELSE 'ignored' END AS action,
           st AS new_status,
           coalesce(CAST(timezone('UTC', try_cast(CASE WHEN coalesce(created_text, '') <> '' THEN created_text ELSE ts_text END AS TIMESTAMPTZ)) AS TIMESTAMP),
                    received_at) AS event_at
    FROM (
        SELECT *, lower(regexp_replace(CASE WHEN order_status IS NOT NULL AND order_status <> '' THEN order_status ELSE new_status END,
                                       '^\s+|\s+$', '', 'g')) AS st
        FROM deduped
    )
    WHERE received_at <= (SELECT as_of FROM params)
),
docs AS (
    SELECT DISTINCT order_id, merchant_id, CAST(timezone('UTC', fetched_at) AS TIMESTAMP) AS fetched_at, body FROM order_docs
),
usable AS (
    SELECT order_id, fetched_at, body, CAST(body AS JSON) AS d
    FROM docs
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND NOT regexp_full_match(body, '\s*\{\s*\}\s*')
      AND NOT coalesce(CASE json_type(body, '$._api_error')
                WHEN 'BOOLEAN' THEN json_extract_string(body, '$._api_error') = 'true'
                WHEN 'NULL' THEN false
                WHEN 'VARCHAR' THEN json_extract_string(body, '$._api_error') <> ''
                WHEN 'ARRAY' THEN json_array_length(body, '$._api_error') > 0
                WHEN 'OBJECT' THEN len(json_keys(body, '$._api_error')) > 0
                ELSE try_cast(json_extract_string(body, '$._api_error') AS DOUBLE) <> 0 END, false)
),
creates AS (
    SELECT event_id, order_id, merchant_id, received_at FROM routed WHERE action = 'create'
),
chosen AS (
    SELECT c.*, u.fetched_at, u.d
    FROM creates c
    JOIN usable u USING (order_id)
    QUALIFY row_number() OVER (
        PARTITION BY c.event_id
        ORDER BY CASE WHEN u.fetched_at >= c.received_at THEN 0 ELSE 1 END,
                 CASE WHEN u.fetched_at >= c.received_at THEN epoch_us(u.fetched_at) ELSE -epoch_us(u.fetched_at) END,
                 u.body) = 1
),
flat AS (
    SELECT ch.event_id, ch.order_id, ch.merchant_id, ch.received_at,
           json_extract_string(d, '$.status') AS status_raw, json_type(d, '$.status') AS status_type,
           json_extract_string(d, '$.created_at') AS created_raw, json_type(d, '$.created_at') AS created_type,
           json_type(d, '$.total') AS total_type, json_extract_string(d, '$.total') AS total_raw,
           json_type(d, '$.final_value') AS final_type, json_extract_string(d, '$.final_value') AS final_raw,
           json_type(d, '$.sales_channel') AS channel_type, json_extract_string(d, '$.sales_channel') AS channel_raw,
           CASE WHEN json_type(d, '$.delivery_address') = 'OBJECT' AND len(json_keys(d, '$.delivery_address')) > 0
                    THEN json_extract(d, '$.delivery_address')
                WHEN json_type(d, '$.deliveryAddress') = 'OBJECT' AND len(json_keys(d, '$.deliveryAddress')) > 0
                    THEN json_extract(d, '$.deliveryAddress') END AS addr
    FROM chosen ch
),
coords AS (
    SELECT *,
           coalesce(
               CASE WHEN json_type(addr, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(addr, '$.lat') AS DOUBLE) <> 0 THEN json_extract_string(addr, '$.lat') WHEN json_type(addr, '$.lat') = 'VARCHAR' AND json_extract_string(addr, '$.lat') <> '' THEN json_extract_string(addr, '$.lat') WHEN json_type(addr, '$.lat') = 'BOOLEAN' AND json_extract_string(addr, '$.lat') = 'true' THEN 'true' WHEN json_type(addr, '$.lat') = 'ARRAY' AND json_array_length(addr, '$.lat') > 0 THEN '[]' WHEN json_type(addr, '$.lat') = 'OBJECT' AND len(json_keys(addr, '$.lat')) > 0 THEN '{}' END, 
               CASE WHEN json_type(addr, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(addr, '$.latitude') AS DOUBLE) <> 0 THEN json_extract_string(addr, '$.latitude') WHEN json_type(addr, '$.latitude') = 'VARCHAR' AND json_extract_string(addr, '$.latitude') <> '' THEN json_extract_string(addr, '$.latitude') WHEN json_type(addr, '$.latitude') = 'BOOLEAN' AND json_extract_string(addr, '$.latitude') = 'true' THEN 'true' WHEN json_type(addr, '$.latitude') = 'ARRAY' AND json_array_length(addr, '$.latitude') > 0 THEN '[]' WHEN json_type(addr, '$.latitude') = 'OBJECT' AND len(json_keys(addr, '$.latitude')) > 0 THEN '{}' END, 
               CASE WHEN json_type(addr, '$.latitud') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(addr, '$.latitud') AS DOUBLE) <> 0 THEN json_extract_string(addr, '$.latitud') WHEN json_type(addr, '$.latitud') = 'VARCHAR' AND json_extract_string(addr, '$.latitud') <> '' THEN json_extract_string(addr, '$.latitud') WHEN json_type(addr, '$.latitud') = 'BOOLEAN' AND json_extract_string(addr, '$.latitud') = 'true' THEN 'true' WHEN json_type(addr, '$.latitud') = 'ARRAY' AND json_array_length(addr, '$.latitud') > 0 THEN '[]' WHEN json_type(addr, '$.latitud') = 'OBJECT' AND len(json_keys(addr, '$.latitud')) > 0 THEN '{}' END) AS lat_raw,
           coalesce(
               CASE WHEN json_type(addr, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(addr, '$.lng') AS DOUBLE) <> 0 THEN json_extract_string(addr, '$.lng') WHEN json_type(addr, '$.lng') = 'VARCHAR' AND json_extract_string(addr, '$.lng') <> '' THEN json_extract_string(addr, '$.lng') WHEN json_type(addr, '$.lng') = 'BOOLEAN' AND json_extract_string(addr, '$.lng') = 'true' THEN 'true' WHEN json_type(addr, '$.lng') = 'ARRAY' AND json_array_length(addr, '$.lng') > 0 THEN '[]' WHEN json_type(addr, '$.lng') = 'OBJECT' AND len(json_keys(addr, '$.lng')) > 0 THEN '{}' END, 
               CASE WHEN json_type(addr, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(addr, '$.longitude') AS DOUBLE) <> 0 THEN json_extract_string(addr, '$.longitude') WHEN json_type(addr, '$.longitude') = 'VARCHAR' AND json_extract_string(addr, '$.longitude') <> '' THEN json_extract_string(addr, '$.longitude') WHEN json_type(addr, '$.longitude') = 'BOOLEAN' AND json_extract_string(addr, '$.longitude') = 'true' THEN 'true' WHEN json_type(addr, '$.longitude') = 'ARRAY' AND json_array_length(addr, '$.longitude') > 0 THEN '[]' WHEN json_type(addr, '$.longitude') = 'OBJECT' AND len(json_keys(addr, '$.longitude')) > 0 THEN '{}' END, 
               CASE WHEN json_type(addr, '$.longitud') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(addr, '$.longitud') AS DOUBLE) <> 0 THEN json_extract_string(addr, '$.longitud') WHEN json_type(addr, '$.longitud') = 'VARCHAR' AND json_extract_string(addr, '$.longitud') <> '' THEN json_extract_string(addr, '$.longitud') WHEN json_type(addr, '$.longitud') = 'BOOLEAN' AND json_extract_string(addr, '$.longitud') = 'true' THEN 'true' WHEN json_type(addr, '$.longitud') = 'ARRAY' AND json_array_length(addr, '$.longitud') > 0 THEN '[]' WHEN json_type(addr, '$.longitud') = 'OBJECT' AND len(json_keys(addr, '$.longitud')) > 0 THEN '{}' END, 
               CASE WHEN json_type(addr, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(addr, '$.lon') AS DOUBLE) <> 0 THEN json_extract_string(addr, '$.lon') WHEN json_type(addr, '$.lon') = 'VARCHAR' AND json_extract_string(addr, '$.lon') <> '' THEN json_extract_string(addr, '$.lon') WHEN json_type(addr, '$.lon') = 'BOOLEAN' AND json_extract_string(addr, '$.lon') = 'true' THEN 'true' WHEN json_type(addr, '$.lon') = 'ARRAY' AND json_array_length(addr, '$.lon') > 0 THEN '[]' WHEN json_type(addr, '$.lon') = 'OBJECT' AND len(json_keys(addr, '$.lon')) > 0 THEN '{}' END) AS lng_raw
    FROM flat
),
typed AS (
    SELECT c.event_id, c.order_id, c.merchant_id, c.received_at,
           CASE WHEN status_type IS NULL OR status_type = 'NULL' OR status_raw = '' OR status_raw = 'false'
                     OR (status_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(status_raw AS DOUBLE) = 0)
                THEN 'pending' ELSE replace(lower(status_raw), ' ', '_') END AS status,
           coalesce(
               CASE WHEN created_type = 'VARCHAR' AND regexp_full_match(created_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})')
                        THEN CAST(timezone('UTC', try_cast(created_raw AS TIMESTAMPTZ)) AS TIMESTAMP)
                    WHEN created_type = 'VARCHAR' AND regexp_full_match(created_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
                        THEN try_cast(created_raw AS TIMESTAMP) + INTERVAL 3 HOUR END,
               c.received_at) AS created_at,
           CASE WHEN total_type IS NOT NULL THEN
                    CASE WHEN total_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR total_type = 'VARCHAR'
                         THEN CAST(try_cast(total_raw AS DOUBLE) AS DECIMAL(10, 2)) END
                WHEN final_type IS NOT NULL THEN
                    CASE WHEN final_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR final_type = 'VARCHAR'
                         THEN CAST(try_cast(final_raw AS DOUBLE) AS DECIMAL(10, 2)) END
                ELSE 0 END AS total_value,
           CASE WHEN channel_type IS NULL OR channel_type = 'NULL' OR channel_raw = '' OR channel_raw = 'false'
                     OR (channel_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(channel_raw AS DOUBLE) = 0)
                THEN 'app_proprio' ELSE channel_raw END AS sales_channel,
           CASE WHEN try_cast(lat_raw AS DOUBLE) IS NOT NULL AND try_cast(lng_raw AS DOUBLE) IS NOT NULL
                THEN try_cast(lat_raw AS DOUBLE) END AS lat,
           CASE WHEN try_cast(lat_raw AS DOUBLE) IS NOT NULL AND try_cast(lng_raw AS DOUBLE) IS NOT NULL
                THEN try_cast(lng_raw AS DOUBLE) END AS lng
    FROM coords c
),
enriched AS (
    SELECT t.*, m.default_start_time AS st_time, m.default_end_time AS en_time,
           CASE WHEN abs(t.lat) <= 90 AND abs(t.lng) <= 180 THEN
               CAST(round(2 * 6371 * atan2(sqrt(a), sqrt(1 - a)), 2) AS DECIMAL(10, 2)) END AS distance_km,
           CASE WHEN coalesce(m.distance_threshold_near, 0) = 0 THEN 2.0 ELSE m.distance_threshold_near END AS near_t,
           CASE WHEN coalesce(m.distance_threshold_medium, 0) = 0 THEN 5.0 ELSE m.distance_threshold_medium END AS medium_t
    FROM (
        SELECT t.*,
               pow(sin(radians(t.lat - CAST(m.address_lat AS DOUBLE)) / 2), 2)
               + cos(radians(CAST(m.address_lat AS DOUBLE))) * cos(radians(t.lat))
                 * pow(sin(radians(t.lng - CAST(m.address_lng AS DOUBLE)) / 2), 2) AS a
        FROM typed t JOIN merchants m USING (merchant_id)
    ) t
    JOIN merchants m USING (merchant_id)
),
orders AS (
    SELECT *,
           CASE WHEN distance_km IS NULL THEN NULL WHEN distance_km <= near_t THEN 'near'
                WHEN distance_km <= medium_t THEN 'medium' ELSE 'far' END AS distance_zone,
           CASE WHEN st_time > en_time
                     AND (epoch_us(created_at - INTERVAL 3 HOUR) % 86400000000) <= CAST(en_time AS BIGINT) * 1000000
                THEN CAST(created_at - INTERVAL 3 HOUR AS DATE) - 1
                ELSE CAST(created_at - INTERVAL 3 HOUR AS DATE) END AS operation_day
    FROM enriched
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, event_id) = 1
),
updates AS (
    SELECT u.order_id, u.received_at, u.event_id, u.new_status, u.event_at
    FROM routed u JOIN orders o ON u.order_id = o.order_id AND u.received_at >= o.received_at
    WHERE u.action = 'update'
),
state AS (
    SELECT o.order_id, o.merchant_id, o.operation_day, o.created_at, o.total_value, o.sales_channel, o.distance_zone,
           coalesce((SELECT new_status FROM updates u WHERE u.order_id = o.order_id ORDER BY received_at DESC, event_id DESC LIMIT 1),
                    o.status) AS status,
           (SELECT event_at FROM updates u WHERE u.order_id = o.order_id AND u.new_status = 'delivered'
            ORDER BY received_at DESC, event_id DESC LIMIT 1) AS delivered_at
    FROM orders o
),
openings AS (
    SELECT merchant_id, operation_day, min(created_at) AS opened_at
    FROM state WHERE created_at <= (SELECT as_of FROM params)
    GROUP BY ALL
),
shifts AS (
    SELECT o.merchant_id, o.operation_day, o.opened_at,
           m.default_start_time AS start_time, m.default_end_time AS end_time, m.default_delivery_capacity AS delivery_capacity,
           lead(o.opened_at) OVER (PARTITION BY o.merchant_id ORDER BY o.operation_day) AS next_open,
           (SELECT min(CAST(timezone('UTC', r.requested_at) AS TIMESTAMP)) FROM admin_requests r
             WHERE r.action = 'close_shift' AND r.merchant_id = o.merchant_id
               AND CAST(timezone('UTC', r.requested_at) AS TIMESTAMP) >= o.opened_at) AS requested
    FROM openings o JOIN merchants m USING (merchant_id)
),
closing AS (
    SELECT *,
           least(requested, next_open,
                 CASE WHEN date_trunc('day', opened_at - INTERVAL 3 HOUR) + to_hours(end_time // 3600) > opened_at - INTERVAL 3 HOUR
                      THEN date_trunc('day', opened_at - INTERVAL 3 HOUR) + to_hours(end_time // 3600) + INTERVAL 3 HOUR
                      ELSE date_trunc('day', opened_at - INTERVAL 3 HOUR) + to_hours(end_time // 3600) + INTERVAL 27 HOUR END
           ) AS close_at
    FROM shifts
),
final_shifts AS (
    SELECT merchant_id, operation_day, opened_at, start_time, end_time, delivery_capacity, next_open,
           CASE WHEN close_at <= (SELECT as_of FROM params) THEN close_at END AS closed_at
    FROM closing
),
stats AS (
    SELECT merchant_id, operation_day,
           count(*) AS n, count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled,
           sum(total_value) AS revenue,
           avg((epoch_us(delivered_at) - epoch_us(created_at)) / 60000000.0) FILTER (WHERE delivered_at IS NOT NULL) AS dmin,
           avg(total_value) FILTER (WHERE status <> 'cancelled') AS ticket,
           count(*) FILTER (WHERE distance_zone = 'near') AS near_n,
           count(*) FILTER (WHERE distance_zone = 'medium') AS medium_n,
           count(*) FILTER (WHERE distance_zone = 'far') AS far_n
    FROM state GROUP BY ALL
),
channels AS (
    SELECT merchant_id, operation_day, map(list(sales_channel ORDER BY sales_channel), list(n ORDER BY sales_channel)) AS orders_by_channel
    FROM (SELECT merchant_id, operation_day, sales_channel, count(*) AS n FROM state
          WHERE sales_channel IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT merchant_id || ':' || CAST(operation_day AS VARCHAR) AS shift_id, merchant_id, operation_day, opened_at, closed_at,
       start_time, end_time, delivery_capacity
FROM final_shifts
