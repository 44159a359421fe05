SELECT
    sale_id,
    ['North', 'South', 'East', 'West'][(row_number() OVER (ORDER BY sale_id) - 1) % 4 + 1] AS label
FROM star_sales
