WITH slots AS (
    SELECT shop_id, isodow(sales_date)::INTEGER AS day_of_week,
           hour(sales_date)::INTEGER AS hour_of_day, count(*) AS sale_count,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT staff_id) AS sellers
    FROM shop_sales
    WHERE sales_date IS NOT NULL AND shop_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, sale_count / sum(sale_count) OVER (PARTITION BY shop_id) AS share_of_shop
FROM slots
