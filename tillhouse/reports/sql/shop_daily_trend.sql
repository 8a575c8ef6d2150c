WITH daily AS (
    SELECT shop_id, sales_date::DATE AS sold_on, sum(amount) AS total
    FROM sale_lines
    WHERE sales_date IS NOT NULL AND shop_id IS NOT NULL
    GROUP BY ALL
),
spread AS (
    SELECT *, max(sold_on) OVER (PARTITION BY shop_id) AS last_sold, unnest(range(28)) AS age
    FROM daily
)
SELECT shop_id, sold_on + age::INTEGER AS sale_day,
       coalesce(sum(total) FILTER (age = 0), 0)::DOUBLE AS revenue,
       coalesce(sum(total) FILTER (age < 7), 0)::DOUBLE / 7 AS average_7d,
       sum(total)::DOUBLE / 28 AS average_28d
FROM spread
WHERE sale_day <= last_sold
GROUP BY ALL
