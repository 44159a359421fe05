SELECT employee_id, last_login, notes FROM employee_log
WHERE employee_id IN (SELECT employee_id FROM employees)
