WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
), baselines AS (
    SELECT query_hash, count(*) AS n, sum(duration_us) AS total
    FROM runs WHERE ts < TIMESTAMP '2024-01-16'
    GROUP BY query_hash HAVING n >= 5
)
SELECT event_id, ts, query_hash, duration_us, total / n AS baseline_us
FROM runs JOIN baselines USING (query_hash)
WHERE ts >= TIMESTAMP '2024-01-16' AND CAST(duration_us AS HUGEINT) * n > 3 * total
