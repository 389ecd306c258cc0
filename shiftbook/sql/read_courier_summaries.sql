-- One row per (store window, courier) of the vendor's courier summaries: latest landing, then lowest position.
SELECT merchant_id, CAST(timezone('UTC', window_start) AS TIMESTAMP) AS window_start,
       CAST(timezone('UTC', window_end) AS TIMESTAMP) AS window_end,
       CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(body, '$.id') AS BIGINT) WHEN json_type(body, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.id'), '[0-9]+') THEN try_cast(json_extract_string(body, '$.id') AS BIGINT) END AS courier_id,
       json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.phone_number') AS phone_number,
       position
FROM courier_summaries
QUALIFY row_number() OVER (PARTITION BY merchant_id, window_start, window_end, CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(body, '$.id') AS BIGINT) WHEN json_type(body, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.id'), '[0-9]+') THEN try_cast(json_extract_string(body, '$.id') AS BIGINT) END
                           ORDER BY fetched_at DESC, position ASC) = 1
