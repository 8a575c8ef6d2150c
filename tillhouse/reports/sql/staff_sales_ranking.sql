WITH totals AS (
    SELECT staff_id, staff_name, staff.shop_id, count(DISTINCT sales_id) AS sale_count,
           coalesce(sum(amount), 0) AS total
    FROM staff LEFT JOIN sale_lines USING (staff_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total::DOUBLE AS revenue,
       (rank() OVER (PARTITION BY shop_id ORDER BY total DESC))::INTEGER AS shop_rank,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY shop_id), 0)::DOUBLE AS shop_share
FROM totals
