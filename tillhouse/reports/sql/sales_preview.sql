SELECT * REPLACE (total_amount::DOUBLE AS total_amount)
FROM sales_view
ORDER BY sales_id, product_description, total_amount, shop_name
LIMIT 10
