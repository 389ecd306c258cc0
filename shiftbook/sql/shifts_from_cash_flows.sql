-- Past shifts from register sessions of known stores: business day = local (UTC-3) date of the opening.
WITH sessions AS (
    SELECT merchant_id,
           CAST(json_extract(body, '$.id') AS BIGINT) AS cash_flow_id,
           CAST(timezone('UTC', try_cast(json_extract_string(body, '$.open_at') AS TIMESTAMPTZ)) AS TIMESTAMP) AS open_at,
           CAST(timezone('UTC', try_cast(json_extract_string(body, '$.closed_at') AS TIMESTAMPTZ)) AS TIMESTAMP) AS closed_at,
           position
    FROM register_sessions
    QUALIFY row_number() OVER (PARTITION BY merchant_id, CAST(json_extract(body, '$.id') AS BIGINT)
                               ORDER BY fetched_at DESC, position ASC, body ASC) = 1
)
SELECT s.merchant_id,
       CAST(s.open_at - INTERVAL 3 HOUR AS DATE) AS operation_day,
       s.open_at AS opened_at, s.closed_at, s.cash_flow_id,
       m.default_start_time AS start_time, m.default_end_time AS end_time,
       m.default_delivery_capacity AS delivery_capacity
FROM sessions s
JOIN merchants m USING (merchant_id)
WHERE s.open_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.merchant_id, CAST(s.open_at - INTERVAL 3 HOUR AS DATE), s.open_at
                           ORDER BY s.position DESC, s.cash_flow_id DESC) = 1
