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
