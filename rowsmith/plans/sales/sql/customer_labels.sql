SELECT
    customer_id,
    CAST(customer_id AS VARCHAR) AS id_text,
    concat(first_name, ' ', last_name, ' #', id_text) AS lenient_label,
    first_name || ' ' || last_name || ' #' || id_text AS strict_label
FROM star_customers
