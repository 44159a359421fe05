SELECT log_id, last_login, row_number() OVER (ORDER BY last_login NULLS FIRST, log_id) AS row_no
FROM employee_log
