WITH stocks AS (
    SELECT product_code, sum(product_quantity)::BIGINT AS stock FROM products GROUP BY ALL
),
figures AS (
    SELECT product_code, stock,
           max(sold_on) FILTER (quantity > 0) AS last_sold,
           coalesce(sum(quantity) FILTER (sold_on > DATE '2026-02-28' - 90), 0)::BIGINT AS units_90d
    FROM stocks
    LEFT JOIN (
        SELECT *, sales_date::DATE AS sold_on FROM shop_sales WHERE sales_date < DATE '2026-03-01'
    ) USING (product_code)
    GROUP BY ALL
)
SELECT *, CASE WHEN units_90d > 0 THEN stock * 90 / units_90d END AS days_of_cover,
       CASE WHEN last_sold IS NULL THEN 'never_sold' WHEN days_of_cover IS NULL THEN 'idle'
            WHEN days_of_cover < 30 THEN 'reorder' ELSE 'ok' END AS state
FROM figures
