WITH unmatched (parent_table, missing_key, sales_id, sales_date) AS (
    SELECT 'products', product_code::VARCHAR, sales_id, sales_date
    FROM shop_sales ANTI JOIN products USING (product_code)
    UNION ALL
    SELECT 'customers', customer_id::VARCHAR, sales_id, sales_date
    FROM shop_sales ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'staff', staff_id::VARCHAR, sales_id, sales_date
    FROM shop_sales ANTI JOIN staff USING (staff_id)
    UNION ALL
    SELECT 'shops', shop_id::VARCHAR, sales_id, sales_date
    FROM shop_sales ANTI JOIN shops USING (shop_id)
)
SELECT parent_table, missing_key, count(*) AS sale_count, min(sales_id) AS first_sales_id,
       max(sales_date) AS last_seen
FROM unmatched
WHERE missing_key IS NOT NULL
GROUP BY ALL
