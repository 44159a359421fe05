WITH logins AS (
    SELECT employee_id, CAST(last_login AS DATE) AS day FROM employee_log
), days AS (
    SELECT DISTINCT day AS login_date FROM logins
)
SELECT
    login_date,
    count(*) FILTER (day = login_date) AS logins,
    count(DISTINCT employee_id) FILTER (day = login_date) AS active_day,
    count(DISTINCT employee_id) AS active_30_days
FROM days JOIN logins ON day BETWEEN login_date - 29 AND login_date
GROUP BY login_date
