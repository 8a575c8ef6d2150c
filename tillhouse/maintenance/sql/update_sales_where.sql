SELECT * REPLACE (
    CASE WHEN shop_id = 'BRN002' AND sales_date >= TIMESTAMP '2025-01-01' THEN 'BRN003'
         ELSE shop_id END AS shop_id
)
FROM shop_sales
