WITH facts AS (
    SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month
    FROM star_sales
    LEFT JOIN star_products USING (product_id)
    LEFT JOIN star_customers USING (customer_id)
), regions AS (
    SELECT DISTINCT region FROM star_customers
), lines AS (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM star_products)) AS category FROM regions
), cells AS (
    SELECT *, unnest((SELECT list(DISTINCT sale_month) FROM facts)) AS sale_month FROM lines
)
SELECT
    region, category, sale_month,
    count(sale_id) AS sale_count,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS revenue
FROM cells LEFT JOIN facts USING (region, category, sale_month)
WHERE region IS NOT NULL AND category IS NOT NULL AND sale_month IS NOT NULL
GROUP BY ALL
