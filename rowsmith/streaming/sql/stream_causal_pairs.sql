WITH events AS (
    SELECT DISTINCT * FROM trace_events
)
SELECT
    effect.event_id,
    effect.parent_event_id,
    effect.query_hash,
    cause.query_hash AS parent_query_hash,
    epoch_us(effect.ts) - epoch_us(cause.ts) AS lag_us
FROM events effect JOIN events cause ON cause.event_id = effect.parent_event_id
WHERE effect.event_id <> cause.event_id AND lag_us BETWEEN 0 AND 600000000
