SELECT * FROM employee_log WHERE log_id > (SELECT max(log_id) - 1000 FROM employee_log)
