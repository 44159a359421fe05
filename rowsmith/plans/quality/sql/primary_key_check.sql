SELECT
    product_id,
    count(*) AS batch_rows,
    product_id IS NULL AS is_null_key,
    product_id IS NOT NULL AND count(*) > 1 AS is_repeated,
    coalesce(product_id IN (SELECT product_id FROM star_products), false) AS is_stored
FROM warehouse_products
GROUP BY product_id
HAVING product_id IS NULL OR count(*) > 1 OR product_id IN (SELECT product_id FROM star_products)
