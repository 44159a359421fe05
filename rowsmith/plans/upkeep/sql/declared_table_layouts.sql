SELECT 'employee_id' AS lookup_key, employee_id AS row_id, user_name,
       NULL AS customer_id, NULL AS sale_date, NULL AS total_amount
FROM employees WHERE employee_id > 0 AND employee_id <= 100
UNION ALL
SELECT 'customer_id', sale_id, NULL, customer_id, sale_date, total_amount
FROM star_sales WHERE customer_id > 0 AND customer_id <= 100
UNION ALL
SELECT 'sale_date', sale_id, NULL, customer_id, sale_date, total_amount
FROM star_sales WHERE sale_date > DATE '2023-11-30' AND sale_date <= DATE '2023-12-31'
