WITH facts AS (
    SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month
    FROM star_sales
    LEFT JOIN star_products USING (product_id)
    LEFT JOIN star_customers USING (customer_id)
)
SELECT
    CAST(grouping(region, category, sale_month) AS INTEGER) AS rolled_up,
    region, category, sale_month,
    count(*) AS sale_count,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS revenue,
    count(DISTINCT customer_id) AS customers
FROM facts
GROUP BY CUBE (region, category, sale_month)
HAVING count(*) > 0
