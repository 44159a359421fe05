SELECT 'login_feed' AS source_table, change_id AS row_id, 'employee_id' AS column_name
FROM login_feed WHERE employee_id IS NULL
UNION SELECT 'sale_landing', line_id, 'product_id' FROM sale_landing WHERE product_id IS NULL
UNION SELECT 'sale_landing', line_id, 'sold_at' FROM sale_landing WHERE sold_at IS NULL
UNION SELECT 'sale_landing', line_id, 'quantity' FROM sale_landing WHERE quantity IS NULL
UNION SELECT 'sale_landing', line_id, 'total_amount' FROM sale_landing WHERE total_amount IS NULL
