WITH lines AS (
    SELECT
        line_id, batch_id,
        product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM star_products)
            AS placeholder_product,
        customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM star_customers)
            AS placeholder_customer,
        coalesce(quantity BETWEEN -2147483648 AND 2147483647, true)
            AND coalesce(abs(round(total_amount, 2)) < 10000000000000000, true) AS fits
    FROM sale_landing
), judged AS (
    SELECT *, NOT bool_and(fits) OVER batch AS stays,
           bool_or(placeholder_product OR placeholder_customer OR NOT fits) OVER batch AS held
    FROM lines
    WINDOW batch AS (PARTITION BY batch_id)
)
SELECT
    line_id, batch_id, placeholder_product, placeholder_customer,
    CASE WHEN NOT stays THEN
        (SELECT coalesce(max(sale_id), 0) FROM star_sales)
            + (SELECT count(*) FROM judged WHERE NOT held)
            + row_number() OVER (PARTITION BY stays ORDER BY line_id)
    END AS sale_id,
    stays AS in_quarantine
FROM judged WHERE held
