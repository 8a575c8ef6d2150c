WITH judged(table_name, key_value, reason) AS (
    SELECT 'products', product_code,
           if(row_number() OVER (PARTITION BY product_code) > 1, 'repeated_key', NULL)
    FROM products
    UNION ALL
    SELECT 'shops', shop_id, if(row_number() OVER (PARTITION BY shop_id) > 1, 'repeated_key', NULL)
    FROM shops
    UNION ALL
    SELECT 'customers', customer_id::VARCHAR, NULL FROM customers
    UNION ALL
    SELECT 'staff', staff_id::VARCHAR, if(shop_id IN (SELECT shop_id FROM shops), NULL, 'no_shop')
    FROM staff
    UNION ALL
    SELECT 'shop_sales', sales_id::VARCHAR, CASE
        WHEN product_code NOTNULL AND product_code NOT IN (SELECT product_code FROM products)
            THEN 'no_product'
        WHEN customer_id NOTNULL AND customer_id NOT IN (SELECT customer_id FROM customers)
            THEN 'no_customer'
        WHEN staff_id NOTNULL
            AND staff_id NOT IN (SELECT staff_id FROM staff SEMI JOIN shops USING (shop_id))
            THEN 'no_staff'
        WHEN shop_id NOTNULL AND shop_id NOT IN (SELECT shop_id FROM shops) THEN 'no_shop' END
    FROM shop_sales
)
SELECT table_name, key_value, count(*) - count(reason) AS rows_kept,
       count(reason) AS rows_set_aside, max(reason) AS reason
FROM judged
GROUP BY table_name, key_value
