WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
), marked AS (
    SELECT *, coalesce(lag(ts) OVER same_call >= ts - INTERVAL 10 MINUTE, false) AS warm
    FROM runs
    WHERE parameter_text IS NOT NULL
    WINDOW same_call AS (PARTITION BY query_hash, parameter_text ORDER BY ts, event_id)
)
SELECT
    query_hash,
    count(*) FILTER (warm) AS warm_runs,
    count(*) FILTER (NOT warm) AS cold_runs,
    avg(duration_us) FILTER (warm) AS warm_mean_us,
    avg(duration_us) FILTER (NOT warm) AS cold_mean_us
FROM marked
GROUP BY query_hash
