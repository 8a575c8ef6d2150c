WITH all_keys (table_name, batch_no, key_value) AS (
    SELECT 'new_products', batch_no, product_code FROM new_products
    UNION ALL SELECT 'products', NULL, product_code FROM products
    UNION ALL SELECT 'product_feed', NULL, product_code FROM product_feed
    UNION ALL SELECT 'shops', NULL, shop_id FROM shops
    UNION ALL SELECT 'shop_feed', NULL, shop_id FROM shop_feed
    UNION ALL SELECT 'customers', NULL, customer_id::VARCHAR FROM customers
    UNION ALL SELECT 'staff', NULL, staff_id::VARCHAR FROM staff
    UNION ALL SELECT 'shop_sales', NULL, sales_id::VARCHAR FROM shop_sales
)
SELECT *, count(*) AS row_count
FROM all_keys
GROUP BY table_name, batch_no, key_value
HAVING count(*) > 1 OR key_value IS NULL
