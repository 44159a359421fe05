SELECT last_login, notes FROM employee_log WHERE employee_id = 50
