SELECT * FROM warehouse_products UNION ALL SELECT * FROM star_products
