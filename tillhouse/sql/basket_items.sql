-- The distinct products that one customer bought in one shop at one time.
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, shop_id, sales_date) AS basket,
       product_code AS code
FROM shop_sales
WHERE quantity > 0 AND customer_id IS NOT NULL AND shop_id IS NOT NULL
  AND sales_date IS NOT NULL AND product_code IS NOT NULL
