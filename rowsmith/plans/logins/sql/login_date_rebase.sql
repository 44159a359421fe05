WITH shifted AS (
    SELECT *, coalesce(DATE '2024-02-01' - CAST(max(last_login) OVER () AS DATE), 0) AS shift
    FROM employee_log
)
SELECT
    log_id,
    CAST(shift AS INTEGER) AS shift_days,
    last_login + to_days(shift_days) AS shifted_login,
    created_date + to_days(shift_days) AS shifted_created
FROM shifted
