SELECT 'login_feed.employee_id' AS child_column, change_id AS row_id, employee_id AS missing_key
FROM login_feed ANTI JOIN employees USING (employee_id) WHERE employee_id IS NOT NULL
UNION
SELECT 'sale_landing.product_id', line_id, product_id
FROM sale_landing ANTI JOIN star_products USING (product_id) WHERE product_id IS NOT NULL
UNION
SELECT 'sale_landing.customer_id', line_id, customer_id
FROM sale_landing ANTI JOIN star_customers USING (customer_id) WHERE customer_id IS NOT NULL
