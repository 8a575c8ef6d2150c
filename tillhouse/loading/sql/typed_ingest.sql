SELECT typed.* EXCLUDE (faulty),
       concat_ws(
           ',',
           CASE WHEN typed.sales_date IS NULL AND sent.sales_date IS NOT NULL THEN 'sales_date' END,
           CASE WHEN typed.quantity IS NULL AND sent.quantity IS NOT NULL THEN 'quantity' END,
           CASE WHEN typed.shop_id IS NULL AND sent.shop_id IS NOT NULL THEN 'shop_id' END
       ) AS faulty_columns
FROM typed_sales_feed AS typed
JOIN (SELECT DISTINCT * FROM sales_feed) AS sent ON sent.line_id = typed.line_id
