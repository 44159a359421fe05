WITH chosen AS (
    SELECT * FROM warehouse_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY price DESC NULLS LAST, product_name DESC NULLS LAST,
            product_category DESC NULLS LAST
    ) = 1
)
SELECT
    product_id,
    coalesce(c.product_name, s.product_name) AS product_name,
    coalesce(c.product_category, s.category) AS category,
    coalesce(c.price, s.price) AS price,
    CASE
        WHEN s.product_id IS NULL THEN 'inserted'
        WHEN coalesce(c.product_name, s.product_name) IS DISTINCT FROM s.product_name
            OR coalesce(c.product_category, s.category) IS DISTINCT FROM s.category
            OR coalesce(c.price, s.price) IS DISTINCT FROM s.price THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM star_products s FULL JOIN chosen c USING (product_id)
