WITH stored(table_name, column_name, bad_value) AS (
    SELECT 'products', 'product_code', product_code FROM products
    UNION ALL SELECT 'new_products', 'product_code', product_code FROM new_products
    UNION ALL SELECT 'shop_sales', 'product_code', product_code FROM shop_sales
    UNION ALL SELECT 'shops', 'shop_id', shop_id FROM shops
    UNION ALL SELECT 'staff', 'shop_id', shop_id FROM staff
    UNION ALL SELECT 'shop_sales', 'shop_id', shop_id FROM shop_sales
    UNION ALL SELECT 'customers', 'customer_gender', customer_gender FROM customers
    UNION ALL SELECT 'staff', 'gender', gender FROM staff
    UNION ALL SELECT 'customers', 'membership_type', membership_type FROM customers
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM stored
WHERE NOT CASE column_name
    WHEN 'product_code' THEN regexp_full_match(bad_value, '[0-9]{5}/[0-9]{2}/[0-9]{3}')
    WHEN 'shop_id' THEN regexp_full_match(bad_value, '[A-Z]{3}[0-9]{3}')
    WHEN 'membership_type' THEN bad_value IN ('Premium', 'Standard')
    ELSE bad_value IN ('Male', 'Female') END
GROUP BY ALL
