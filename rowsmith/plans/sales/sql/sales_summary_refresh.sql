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
), sales AS (
    SELECT sale_date, product_id, quantity, total_amount FROM star_sales
    UNION ALL SELECT sale_date, product_id, quantity, total_amount FROM conformed WHERE fits
)
SELECT
    CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
    product_id,
    count(*) AS sale_count,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS revenue
FROM sales
GROUP BY ALL
