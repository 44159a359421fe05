WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
)
SELECT
    event_id,
    CAST(row_number() OVER (ORDER BY duration_us DESC, event_id) AS INTEGER) AS rank_no,
    ts, query_hash, parameter_text, duration_us, query_text
FROM runs LEFT JOIN query_catalog USING (query_hash)
QUALIFY rank_no <= 100
