SELECT
    change_id,
    log_id,
    employee_id,
    CASE
        WHEN employee_id IS NULL THEN 'null_employee'
        WHEN employee_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_employee'
        WHEN length(notes) > 1000 THEN 'notes_too_long'
        WHEN log_id IS NOT NULL AND log_id NOT IN (SELECT log_id FROM employee_log)
            THEN 'unknown_log_row'
        ELSE 'accepted'
    END AS verdict
FROM (SELECT DISTINCT * FROM login_feed)
