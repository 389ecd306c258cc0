-- One row per (store, register session) from its latest landing, instants as UTC.
WITH parsed AS (
    SELECT merchant_id,
           CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.id') AS BIGINT)
                WHEN json_type(body, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.id'), '[0-9]+')
                    THEN CAST(json_extract_string(body, '$.id') AS BIGINT) END AS cash_flow_id,
           json_extract_string(body, '$.open_at') AS open_text,
           json_extract_string(body, '$.closed_at') AS closed_text,
           position, fetched_at, body
    FROM register_sessions
)
SELECT merchant_id, cash_flow_id,
       CAST(timezone('UTC', try_cast(open_text AS TIMESTAMPTZ)) AS TIMESTAMP) AS open_at,
       CAST(timezone('UTC', try_cast(closed_text AS TIMESTAMPTZ)) AS TIMESTAMP) AS closed_at,
       position
FROM parsed
WHERE cash_flow_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id, cash_flow_id ORDER BY fetched_at DESC, position ASC, body ASC) = 1
