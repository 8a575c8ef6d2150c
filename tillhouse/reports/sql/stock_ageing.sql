WITH lines AS (SELECT * FROM new_products WHERE staged_at < '2026-03-01'),
stock AS (
    SELECT product_code, sum(units) AS stock
    FROM (
        SELECT product_code, product_quantity::BIGINT AS units FROM products
        UNION ALL SELECT product_code, product_quantity FROM lines
        UNION ALL SELECT product_code, -quantity::BIGINT FROM shop_sales
        WHERE sales_date < '2026-03-01' AND product_code IS NOT NULL
    )
    GROUP BY product_code
),
layers AS (
    SELECT product_code, line_id, staged_at, product_quantity AS room
    FROM lines WHERE product_quantity > 0
    UNION ALL SELECT product_code, NULL, NULL, stock FROM stock
)
SELECT product_code, line_id, staged_at,
       least(room, stock - sum(room) OVER newest_first + room)::BIGINT AS units_left,
       (DATE '2026-02-28' - staged_at::DATE)::INTEGER AS age_days
FROM layers JOIN stock USING (product_code)
WINDOW newest_first AS (PARTITION BY product_code ORDER BY staged_at DESC NULLS LAST, line_id DESC)
QUALIFY units_left > 0
