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
)
SELECT line_id, sale_date, quantity, total_amount, fits FROM conformed
