WITH sizes (column_name, filled_rows, raw_bytes) AS (
    SELECT 'log_id', count(log_id), 8 * count(log_id) FROM employee_log
    UNION ALL SELECT 'employee_id', count(employee_id), 8 * count(employee_id) FROM employee_log
    UNION ALL SELECT 'last_login', count(last_login), 8 * count(last_login) FROM employee_log
    UNION ALL SELECT 'notes', count(notes), coalesce(sum(strlen(notes)), 0) FROM employee_log
    UNION ALL SELECT 'created_date', count(created_date), 8 * count(created_date) FROM employee_log
    UNION ALL SELECT 'modified_date', count(modified_date), 8 * count(modified_date)
    FROM employee_log
)
SELECT
    column_name,
    filled_rows,
    CAST(raw_bytes AS BIGINT) AS raw_bytes,
    column_name IN ('employee_id', 'last_login', 'notes') AS in_copy,
    raw_bytes / nullif(sum(raw_bytes) OVER (), 0) AS share
FROM sizes
