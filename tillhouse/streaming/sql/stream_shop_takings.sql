WITH placed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, sales_date) - to_minutes(unnest([0, 30]))
                  AS window_start
    FROM sale_lines
    WHERE sales_date IS NOT NULL AND shop_id IS NOT NULL
)
SELECT shop_id, window_start, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS revenue
FROM placed
GROUP BY ALL
