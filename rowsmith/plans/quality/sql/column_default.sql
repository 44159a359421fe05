SELECT
    log_id,
    employee_id,
    CAST(NULL AS VARCHAR) AS notes,
    TIMESTAMP '2024-02-01' AS created_date,
    modified_date
FROM employee_log
