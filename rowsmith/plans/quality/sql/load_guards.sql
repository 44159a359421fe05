SELECT 'new_logins' AS guard_name, EXISTS (FROM login_feed WHERE log_id IS NULL) AS has_rows
UNION ALL SELECT 'login_updates', EXISTS (FROM login_feed WHERE log_id IS NOT NULL)
UNION ALL SELECT 'cheap_products', EXISTS (FROM warehouse_products WHERE price < 50)
UNION ALL SELECT 'future_sales', EXISTS (FROM sale_landing WHERE sold_at > TIMESTAMP '2024-02-01')
