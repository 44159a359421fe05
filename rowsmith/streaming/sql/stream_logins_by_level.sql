WITH placed AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, last_login) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        permission_level
    FROM (SELECT DISTINCT * FROM login_feed) LEFT JOIN employees USING (employee_id)
    WHERE log_id IS NULL AND last_login IS NOT NULL
)
SELECT window_start, permission_level, count(*) AS logins FROM placed GROUP BY ALL
