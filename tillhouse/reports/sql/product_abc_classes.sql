WITH totals AS (
    SELECT product_code, coalesce(sum(amount), 0) AS total
    FROM (SELECT DISTINCT product_code FROM products) LEFT JOIN sale_lines USING (product_code)
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(total) OVER (ORDER BY total DESC, product_code) AS so_far,
           sum(greatest(total, 0)) OVER () AS overall
    FROM totals
)
SELECT product_code, total::DOUBLE AS revenue,
       CASE WHEN total > 0 THEN so_far::DOUBLE / overall::DOUBLE END AS cumulative_share,
       CASE WHEN total <= 0 THEN 'C' WHEN (so_far - total) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - total) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
