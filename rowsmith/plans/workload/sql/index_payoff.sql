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
), savings AS (
    SELECT *, (mean_before_us - mean_after_us) * runs_after / 60000000 AS saving
    FROM sides JOIN query_catalog USING (query_hash)
    WHERE table_name IS NOT NULL AND statement_kind IN ('select', 'insert', 'update')
)
SELECT
    table_name,
    count(*) AS queries,
    coalesce(sum(saving) FILTER (statement_kind = 'select'), 0) AS read_minutes_saved,
    coalesce(sum(saving) FILTER (statement_kind <> 'select'), 0) AS write_minutes_saved,
    sum(saving) AS net_minutes_saved
FROM savings
WHERE saving IS NOT NULL
GROUP BY table_name
