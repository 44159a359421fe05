WITH calls AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND lower(database_name) = 'appdb'
        AND NOT is_system AND connection_reset_option = 'None'
)
SELECT
    event_id,
    session_id,
    ts,
    row_number() OVER in_session AS seq,
    lag(event_id) OVER in_session AS previous_event_id
FROM calls
WHERE session_id IS NOT NULL
WINDOW in_session AS (PARTITION BY session_id ORDER BY ts, event_id)
