WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
)
SELECT
    query_hash,
    CAST(ts AS DATE) AS run_date,
    count(*) AS runs,
    CAST(sum(duration_us) AS BIGINT) AS total_us,
    sum(duration_us) / 60000000 AS total_minutes
FROM runs
GROUP BY ALL
