SELECT e.permission_level, e.user_name, l.last_login, l.notes, l.created_date
FROM employee_log l JOIN employees e USING (employee_id)
WHERE e.permission_level IN (1, 20)
ORDER BY e.permission_level, l.last_login NULLS FIRST, e.user_name DESC
