SELECT
    log_id, change_id, employee_id, last_login, notes, changed_at,
    count(*) OVER (PARTITION BY log_id) AS versions
FROM (SELECT DISTINCT * FROM login_feed)
WHERE log_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY changed_at DESC, change_id DESC) = 1
