WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
), marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER query + INTERVAL 60 SECOND, true) AS starts
    FROM runs WHERE client_app_name = 'load-driver'
    WINDOW query AS (PARTITION BY query_hash ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY query_hash ORDER BY ts) AS test
    FROM marked
)
SELECT
    query_hash,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS executions,
    count(DISTINCT session_id) AS sessions,
    avg(duration_us) AS mean_us,
    count(*) / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000, 0) AS per_second
FROM numbered
GROUP BY query_hash, test
