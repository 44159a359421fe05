WITH monthly AS (
    SELECT
        category,
        CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
        CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
    FROM star_sales LEFT JOIN star_products USING (product_id)
    WHERE sale_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    CAST(sum(this.revenue) OVER (
        PARTITION BY this.category, year(this.sale_month) ORDER BY this.sale_month
    ) AS DECIMAL(28, 2)) AS year_to_date,
    earlier.revenue AS prior_year_revenue
FROM monthly this LEFT JOIN monthly earlier
    ON earlier.category IS NOT DISTINCT FROM this.category
    AND earlier.sale_month = this.sale_month - INTERVAL 1 YEAR
