SELECT log_id, employee_id, last_login, notes FROM employee_log
WHERE CAST(last_login AS DATE) = (SELECT CAST(max(last_login) AS DATE) FROM employee_log)
