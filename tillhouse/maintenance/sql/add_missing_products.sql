SELECT * FROM products
UNION ALL
SELECT DISTINCT product_code, 'Unknown', 'Unknown', 'Unknown', 0::DECIMAL(12, 2), 'Unknown', 0
FROM shop_sales ANTI JOIN products USING (product_code)
WHERE product_code IS NOT NULL
