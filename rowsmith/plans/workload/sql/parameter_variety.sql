WITH calls AS (
    SELECT DISTINCT * FROM trace_events
    WHERE event_name = 'rpc_completed' AND lower(database_name) = 'appdb'
        AND NOT is_system AND connection_reset_option = 'None'
), counted AS (
    SELECT session_id, query_hash, parameter_text, count(*) AS n FROM calls
    WHERE session_id IS NOT NULL AND query_hash IS NOT NULL AND parameter_text IS NOT NULL
    GROUP BY ALL
)
SELECT
    session_id,
    query_hash,
    CAST(sum(n) AS BIGINT) AS calls,
    count(*) AS distinct_parameters,
    first(parameter_text ORDER BY n DESC, parameter_text) AS top_parameter,
    max(n) AS top_calls,
    sum(n) > 1 AND count(*) = 1 AS is_stuck
FROM counted
GROUP BY session_id, query_hash
