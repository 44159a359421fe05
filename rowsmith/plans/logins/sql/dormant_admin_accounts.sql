SELECT
    employee_id,
    user_name,
    max(last_login) AS latest_login,
    CAST(DATE '2024-01-01' - CAST(max(last_login) AS DATE) AS INTEGER) AS idle_days
FROM employees LEFT JOIN employee_log USING (employee_id)
WHERE permission_level = 1
GROUP BY employee_id, user_name
HAVING count(*) FILTER (last_login >= TIMESTAMP '2023-10-03') = 0
