WITH staged AS (
    SELECT
        product_id,
        CASE product_category
            WHEN 'Video Games' THEN 'Gaming'
            WHEN 'Sports Cards' THEN 'Collectibles'
            ELSE 'Retro Media'
        END AS product_category,
        CAST(round(CAST(price AS DECIMAL(30, 2)) * 1.10, 2) AS DECIMAL(18, 2)) AS price
    FROM warehouse_products
    WHERE price < 50
    UNION ALL SELECT 1, 'Gaming', 42.42
), enlarged AS (
    SELECT * FROM warehouse_products UNION ALL BY NAME SELECT * FROM staged
)
SELECT
    product_id,
    product_name,
    enlarged.price AS stored_price,
    staged.product_category AS staged_category,
    staged.price AS staged_price
FROM enlarged JOIN staged USING (product_id)
