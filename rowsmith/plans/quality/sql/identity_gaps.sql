WITH ids (source_table, id) AS (
    SELECT 'employee_log', log_id FROM employee_log
    UNION SELECT 'trace_events', event_id FROM trace_events
), neighbours AS (
    SELECT *, lag(id) OVER (PARTITION BY source_table ORDER BY id) AS previous FROM ids
)
SELECT source_table, previous + 1 AS gap_start, id - 1 AS gap_end, id - previous - 1 AS missing_ids
FROM neighbours
WHERE id > previous + 1
