WITH latest AS (
    SELECT * FROM employee_log WHERE last_login IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY last_login DESC, log_id DESC) = 1
)
SELECT employee_id, user_name, log_id, last_login, notes
FROM employees LEFT JOIN latest USING (employee_id)
