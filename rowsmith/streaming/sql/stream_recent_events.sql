WITH calls AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND lower(database_name) = 'appdb'
        AND NOT is_system AND connection_reset_option = 'None'
)
SELECT event_id, ts, client_app_name, database_id, query_hash, session_id
FROM calls
ORDER BY ts DESC, event_id DESC LIMIT 100
