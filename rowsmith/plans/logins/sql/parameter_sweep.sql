SELECT employee_id, count(log_id) AS rows_returned, count(notes) AS noted_rows
FROM employees LEFT JOIN employee_log USING (employee_id)
GROUP BY employee_id
