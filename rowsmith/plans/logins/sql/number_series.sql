SELECT row_number() OVER () AS number FROM employee_log
