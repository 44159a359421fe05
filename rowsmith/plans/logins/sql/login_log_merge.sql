WITH valid AS (
    SELECT DISTINCT * FROM login_feed
    WHERE employee_id IN (SELECT employee_id FROM employees) AND coalesce(length(notes), 0) <= 1000
), updates AS (
    SELECT * FROM valid WHERE log_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM employee_log ANTI JOIN updates USING (log_id)
UNION ALL
SELECT log_id, u.employee_id, u.last_login, u.notes, l.created_date, u.changed_at
FROM employee_log l JOIN updates u USING (log_id)
UNION ALL
SELECT
    (SELECT coalesce(max(log_id), 0) FROM employee_log) + row_number() OVER (ORDER BY change_id),
    employee_id, last_login, notes, TIMESTAMP '2024-02-01', NULL
FROM valid WHERE log_id IS NULL
