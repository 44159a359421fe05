SELECT
    sale_id, sale_date, product_id, customer_id, quantity, total_amount,
    product_name, category, price, first_name, last_name, region
FROM star_sales
    LEFT JOIN star_products USING (product_id)
    LEFT JOIN star_customers USING (customer_id)
