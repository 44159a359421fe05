SELECT
    event_id, ts, client_app_name, database_id, query_hash, session_id, parameter_text, duration_us
FROM trace_events
WHERE event_name = 'rpc_completed' AND lower(database_name) = 'appdb'
    AND NOT is_system AND connection_reset_option = 'None'
