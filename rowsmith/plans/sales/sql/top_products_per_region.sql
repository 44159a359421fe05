WITH revenues AS (
    SELECT region, product_id, product_name, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
    FROM star_sales JOIN star_products USING (product_id) JOIN star_customers USING (customer_id)
    WHERE total_amount IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
)
SELECT
    region,
    CAST(row_number() OVER (PARTITION BY region ORDER BY revenue DESC, product_id) AS INTEGER)
        AS rank_no,
    product_id, product_name, revenue
FROM revenues
QUALIFY rank_no <= 10
