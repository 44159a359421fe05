SELECT log_id, employee_id, last_login, notes FROM employee_log
WHERE last_login IS NOT NULL
QUALIFY row_number() OVER (ORDER BY last_login, log_id) <= (count(*) OVER () + 9) // 10
