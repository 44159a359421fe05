WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
), sides AS (
    SELECT
        query_hash,
        count(*) FILTER (ts < TIMESTAMP '2024-01-16') AS runs_before,
        count(*) FILTER (ts >= TIMESTAMP '2024-01-16') AS runs_after,
        avg(duration_us) FILTER (ts < TIMESTAMP '2024-01-16') AS mean_before_us,
        avg(duration_us) FILTER (ts >= TIMESTAMP '2024-01-16') AS mean_after_us
    FROM runs
    GROUP BY query_hash
)
SELECT
    *,
    mean_before_us / nullif(mean_after_us, 0) AS speedup,
    coalesce(mean_after_us > mean_before_us, false) AS regressed
FROM sides
