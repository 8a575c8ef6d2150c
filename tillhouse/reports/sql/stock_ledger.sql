WITH movements AS (
    SELECT product_code, staged_at::DATE AS movement_date, product_quantity AS came, 0 AS went
    FROM new_products
    UNION ALL
    SELECT product_code, sales_date::DATE, 0, quantity
    FROM shop_sales
    WHERE product_code IS NOT NULL AND sales_date IS NOT NULL AND quantity IS NOT NULL
),
daily AS (
    SELECT product_code, movement_date, sum(came)::BIGINT AS received, sum(went)::BIGINT AS sold
    FROM movements
    GROUP BY ALL
),
openings AS (
    SELECT product_code, sum(product_quantity) AS opening FROM products GROUP BY ALL
)
SELECT daily.*, (coalesce(opening, 0) + sum(received - sold) OVER days)::BIGINT AS balance
FROM daily LEFT JOIN openings USING (product_code)
WINDOW days AS (PARTITION BY product_code ORDER BY movement_date)
