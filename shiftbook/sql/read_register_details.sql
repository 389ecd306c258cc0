-- Totals of each register session from its latest landing; absent or null values are 0.
WITH ranked AS (
    SELECT cash_flow_id, body,
           row_number() OVER (PARTITION BY cash_flow_id ORDER BY fetched_at DESC, body ASC) AS rn
    FROM register_summaries
)
SELECT cash_flow_id,
       coalesce(try_cast(json_extract_string(body, '$.initial_value') AS DECIMAL(10, 2)), 0) AS initial_value,
       coalesce(try_cast(json_extract_string(body, '$.expected_value') AS DECIMAL(10, 2)), 0) AS expected_value,
       coalesce(try_cast(json_extract_string(body, '$.final_value') AS DECIMAL(10, 2)), 0) AS final_value,
       body AS summary
FROM ranked
WHERE rn = 1
