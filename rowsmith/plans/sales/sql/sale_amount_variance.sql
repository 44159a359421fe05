SELECT
    sale_id,
    CAST(quantity * CAST(price AS DECIMAL(28, 2)) AS DECIMAL(30, 2)) AS list_amount,
    CAST(total_amount - list_amount AS DECIMAL(30, 2)) AS variance,
    abs(variance) AS abs_variance,
    quantity % 3 AS loose_units
FROM star_sales LEFT JOIN star_products USING (product_id)
