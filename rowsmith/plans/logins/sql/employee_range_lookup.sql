SELECT employee_id, user_name FROM employees
WHERE employee_id BETWEEN 1 AND 100
ORDER BY employee_id LIMIT 100
