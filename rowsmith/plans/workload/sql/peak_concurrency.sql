WITH runs AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND query_hash IS NOT NULL AND duration_us IS NOT NULL
), spans AS (
    SELECT event_id, database_id, ts - to_microseconds(duration_us) AS started, ts AS ended
    FROM runs WHERE database_id IS NOT NULL AND duration_us > 0
), loads AS (
    SELECT run.event_id, run.database_id, run.started, count(*) AS active
    FROM spans run JOIN spans other
        ON other.database_id = run.database_id
        AND other.started <= run.started AND run.started < other.ended
    GROUP BY ALL
)
SELECT
    database_id,
    date_trunc('hour', started) AS hour_start,
    count(*) AS runs_started,
    max(active) AS peak_active
FROM loads
GROUP BY ALL
