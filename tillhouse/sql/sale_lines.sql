-- Each sale that has a quantity, with each catalogue row of its product.
SELECT *, quantity * product_price::DECIMAL(24, 2) AS amount
FROM shop_sales JOIN products USING (product_code)
WHERE quantity IS NOT NULL
