WITH RECURSIVE events AS (
    SELECT DISTINCT * FROM trace_events
), paths AS (
    SELECT event_id, duration_us, [event_id] AS lineage
    FROM events
    WHERE parent_event_id IS NULL OR parent_event_id NOT IN (SELECT event_id FROM events)
    UNION ALL
    SELECT events.event_id, events.duration_us, list_append(lineage, events.event_id)
    FROM paths JOIN events ON events.parent_event_id = paths.event_id
)
SELECT
    event_id,
    count(*) - 1 AS descendants,
    CAST(coalesce(sum(duration_us), 0) AS BIGINT) AS inclusive_us
FROM (SELECT unnest(lineage) AS event_id, duration_us FROM paths)
GROUP BY event_id
