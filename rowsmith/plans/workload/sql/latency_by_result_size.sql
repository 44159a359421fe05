WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
)
SELECT
    query_hash,
    CAST(if(row_count <= 0, 0, length(CAST(row_count AS VARCHAR))) AS INTEGER) AS size_band,
    count(*) AS runs,
    avg(duration_us) AS mean_us,
    max(duration_us) AS max_us,
    avg(logical_reads) AS mean_reads
FROM runs
WHERE row_count IS NOT NULL
GROUP BY ALL
