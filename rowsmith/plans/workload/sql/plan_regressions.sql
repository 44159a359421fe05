WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_hash ORDER BY ts DESC, event_id DESC) AS age
    FROM runs WHERE plan_hash IS NOT NULL
)
SELECT
    query_hash,
    plan_hash,
    count(*) AS runs,
    avg(duration_us) AS mean_us,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    if(min(mean_us) OVER query > 0, mean_us / min(mean_us) OVER query, NULL) AS slowdown,
    min(age) = 1 AS is_current
FROM ranked
GROUP BY query_hash, plan_hash
WINDOW query AS (PARTITION BY query_hash)
QUALIFY count(*) OVER query > 1
