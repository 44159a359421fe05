WITH RECURSIVE events AS (
    SELECT DISTINCT * FROM trace_events
), chains AS (
    SELECT
        event_id,
        event_id AS root_event_id,
        0 AS depth,
        if(parent_event_id IS NULL, 'complete', 'broken') AS chain_state
    FROM events
    WHERE parent_event_id IS NULL OR parent_event_id NOT IN (SELECT event_id FROM events)
    UNION ALL
    SELECT events.event_id, root_event_id, depth + 1, chain_state
    FROM chains JOIN events ON events.parent_event_id = chains.event_id
)
SELECT event_id, root_event_id, depth, coalesce(chain_state, 'loop') AS chain_state
FROM events LEFT JOIN chains USING (event_id)
