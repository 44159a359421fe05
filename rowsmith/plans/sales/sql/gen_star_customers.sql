SELECT
    n AS customer_id,
    'CustomerFirst' || n AS first_name,
    'CustomerLast' || n AS last_name,
    ['North', 'South', 'East', 'West'][(n - 1) % 4 + 1] AS region
FROM (SELECT row_number() OVER () AS n FROM star_customers)
