-- Per store with a history request: register sessions in its requested days, how many have a rebuilt shift.
WITH sessions AS (
    SELECT merchant_id, CAST(json_extract(body, '$.id') AS BIGINT) AS cash_flow_id,
           CAST(timezone('UTC', try_cast(json_extract_string(body, '$.open_at') AS TIMESTAMPTZ)) AS TIMESTAMP) AS open_at
    FROM register_sessions
    QUALIFY row_number() OVER (PARTITION BY merchant_id, CAST(json_extract(body, '$.id') AS BIGINT)
                               ORDER BY fetched_at DESC, position ASC, body ASC) = 1
),
requests AS (
    SELECT merchant_id, range_start, least(range_end, range_start + 30) AS range_last
    FROM admin_requests
    WHERE action = 'sync_history' AND merchant_id IS NOT NULL AND range_start IS NOT NULL AND range_end IS NOT NULL
      AND range_end >= range_start
),
days AS (
    SELECT DISTINCT merchant_id, CAST(unnest(generate_series(CAST(range_start AS TIMESTAMP), CAST(range_last AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM requests
),
in_range AS (
    SELECT s.* FROM sessions s
    WHERE s.open_at IS NOT NULL AND EXISTS (SELECT 1 FROM days d WHERE d.merchant_id = s.merchant_id
                                            AND d.day = CAST(s.open_at - INTERVAL 3 HOUR AS DATE))
),
built AS (
    SELECT DISTINCT s.merchant_id, s.open_at FROM sessions s JOIN merchants m USING (merchant_id) WHERE s.open_at IS NOT NULL
),
per AS (
    SELECT i.merchant_id, count(*) AS total, count(b.open_at) AS processed
    FROM in_range i LEFT JOIN built b USING (merchant_id, open_at)
    GROUP BY ALL
),
stores AS (
    SELECT DISTINCT merchant_id FROM admin_requests WHERE action = 'sync_history' AND merchant_id IS NOT NULL
)
SELECT s.merchant_id, CAST(coalesce(p.processed, 0) AS BIGINT) AS shifts_processed, CAST(coalesce(p.total, 0) AS BIGINT) AS shifts_total,
       CAST(CASE WHEN coalesce(p.total, 0) > 0 THEN round(CAST(p.processed AS DECIMAL(20, 4)) * 100 / p.total, 2) ELSE 0 END AS DECIMAL(5, 2))
           AS progress_percent
FROM stores s LEFT JOIN per p USING (merchant_id)
