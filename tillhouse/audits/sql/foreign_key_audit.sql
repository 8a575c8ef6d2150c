WITH unmatched (constraint_name, child_id, missing_key) AS (
    SELECT 'staff_shops_fk', staff_id, shop_id::VARCHAR
    FROM staff ANTI JOIN shops USING (shop_id)
    UNION ALL
    SELECT 'shop_sales_products_fk', sales_id, product_code::VARCHAR
    FROM shop_sales ANTI JOIN products USING (product_code)
    UNION ALL
    SELECT 'shop_sales_customers_fk', sales_id, customer_id::VARCHAR
    FROM shop_sales ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'shop_sales_staff_fk', sales_id, staff_id::VARCHAR
    FROM shop_sales ANTI JOIN staff USING (staff_id)
    UNION ALL
    SELECT 'shop_sales_shops_fk', sales_id, shop_id::VARCHAR
    FROM shop_sales ANTI JOIN shops USING (shop_id)
)
SELECT * FROM unmatched WHERE missing_key IS NOT NULL
