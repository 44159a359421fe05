WITH filters (filter_column, filter_value) AS (
    SELECT 'employee_id', employee_id FROM employee_log
    UNION ALL
    SELECT 'permission_level', permission_level
    FROM employee_log LEFT JOIN employees USING (employee_id)
)
SELECT *, count(*) AS row_count, count(*) / (SELECT count(*) FROM employee_log) AS share
FROM filters
GROUP BY filter_column, filter_value
