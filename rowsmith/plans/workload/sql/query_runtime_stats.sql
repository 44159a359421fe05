WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
)
SELECT
    query_hash,
    count(*) AS runs,
    CAST(sum(duration_us) AS BIGINT) AS total_us,
    avg(duration_us) AS mean_us,
    min(duration_us) AS min_us,
    max(duration_us) AS max_us,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM runs
GROUP BY query_hash
