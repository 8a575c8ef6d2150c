WITH openings AS (
    SELECT product_code, sum(product_quantity) AS opening FROM products GROUP BY ALL
)
SELECT sales_id, product_code, sales_date,
       (opening - sum(quantity) OVER (PARTITION BY product_code ORDER BY sales_id))::BIGINT
           AS stock_after
FROM shop_sales JOIN openings USING (product_code)
QUALIFY stock_after <= 0 AND stock_after + quantity > 0
