WITH events AS (
    SELECT DISTINCT * FROM trace_events
), marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER in_session + INTERVAL 30 MINUTE, true) AS starts
    FROM events WHERE session_id IS NOT NULL
    WINDOW in_session AS (PARTITION BY session_id ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY session_id ORDER BY ts) AS spell
    FROM marked
)
SELECT
    session_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS event_count,
    CAST(coalesce(sum(duration_us), 0) AS BIGINT) AS busy_us
FROM numbered
GROUP BY session_id, spell
