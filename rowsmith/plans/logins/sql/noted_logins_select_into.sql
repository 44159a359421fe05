SELECT
    log_id,
    employee_id,
    CAST(last_login AS DATE) AS login_date,
    notes AS note_text,
    CAST(length(notes) AS INTEGER) AS note_length
FROM employee_log
WHERE notes IS NOT NULL
