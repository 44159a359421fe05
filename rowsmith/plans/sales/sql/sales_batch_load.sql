WITH conformed AS (
    SELECT
        * REPLACE (
            TRY_CAST(quantity AS INTEGER) AS quantity,
            TRY_CAST(round(total_amount, 2) AS DECIMAL(18, 2)) AS total_amount
        ),
        CAST(sold_at AS DATE) AS sale_date,
        coalesce(l.quantity BETWEEN -2147483648 AND 2147483647, true)
            AND coalesce(abs(round(l.total_amount, 2)) < 10000000000000000, true) AS fits
    FROM sale_landing l
), bad_lines AS (
    SELECT * FROM conformed
    WHERE NOT fits
        OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM star_products))
        OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM star_customers))
)
SELECT
    (SELECT coalesce(max(sale_id), 0) FROM star_sales)
        + row_number() OVER (ORDER BY line_id) AS sale_id,
    line_id, product_id, customer_id, sale_date, quantity, total_amount
FROM conformed ANTI JOIN bad_lines USING (batch_id)
