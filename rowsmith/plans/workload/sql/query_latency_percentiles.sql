WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
), sorted AS (
    SELECT query_hash, count(*) AS n, list(duration_us ORDER BY duration_us) AS durations
    FROM runs GROUP BY query_hash
)
SELECT
    query_hash,
    n AS runs,
    durations[(50 * n + 99) // 100] AS p50_us,
    durations[(95 * n + 99) // 100] AS p95_us,
    durations[(99 * n + 99) // 100] AS p99_us
FROM sorted
