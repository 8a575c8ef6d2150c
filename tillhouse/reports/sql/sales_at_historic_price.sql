WITH prices AS (
    SELECT *,
           (SELECT product_price FROM new_products AS line
            WHERE line.product_code = sale.product_code AND staged_at <= sales_date
            ORDER BY staged_at DESC, line_id DESC LIMIT 1) AS staged,
           (SELECT max(product_price) FROM products AS item
            WHERE item.product_code = sale.product_code) AS listed
    FROM shop_sales AS sale
)
SELECT sales_id, sales_date, product_code, quantity, coalesce(staged, listed) AS unit_price,
       CASE WHEN staged IS NOT NULL THEN 'staged' WHEN listed IS NOT NULL THEN 'catalogue'
            ELSE 'none' END AS price_source,
       (quantity * unit_price::DECIMAL(24, 2))::DOUBLE AS total_amount
FROM prices
