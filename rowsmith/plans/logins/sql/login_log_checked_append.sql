SELECT
    (SELECT coalesce(max(log_id), 0) FROM employee_log)
        + row_number() OVER (ORDER BY change_id) AS log_id,
    employee_id,
    last_login,
    notes,
    TIMESTAMP '2024-02-01' AS created_date,
    CAST(NULL AS TIMESTAMP) AS modified_date
FROM (SELECT DISTINCT * FROM login_feed) feed
WHERE feed.log_id IS NULL
    AND employee_id IN (SELECT employee_id FROM employees)
    AND coalesce(length(notes), 0) <= 1000
