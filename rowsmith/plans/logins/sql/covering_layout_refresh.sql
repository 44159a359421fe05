WITH changes AS (
    SELECT DISTINCT * FROM login_feed WHERE employee_id IS NOT NULL
), updates AS (
    SELECT * FROM changes SEMI JOIN employee_log USING (log_id)
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT employee_id, last_login, notes FROM employee_log ANTI JOIN updates USING (log_id)
UNION ALL SELECT employee_id, last_login, notes FROM updates
UNION ALL SELECT employee_id, last_login, notes FROM changes WHERE log_id IS NULL
