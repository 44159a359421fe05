SELECT unnest(['base', 'covering']) AS access_path, last_login, notes
FROM employee_log WHERE employee_id = 50
