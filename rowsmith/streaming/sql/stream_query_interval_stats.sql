WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
)
SELECT
    query_hash,
    date_trunc('hour', ts) AS hour_start,
    count(*) AS runs,
    CAST(sum(duration_us) AS BIGINT) AS total_us,
    max(duration_us) AS max_us
FROM runs
GROUP BY ALL
