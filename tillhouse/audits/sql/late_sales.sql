WITH arrivals AS (
    SELECT sales_id, shop_id, sales_date, max(sales_date) OVER earlier AS newest_before
    FROM shop_sales
    WINDOW earlier AS (ORDER BY sales_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, (newest_before::DATE - sales_date::DATE)::INTEGER AS days_late,
       date_trunc('month', newest_before) != date_trunc('month', sales_date) AS reopens_month
FROM arrivals
WHERE sales_date < newest_before - INTERVAL 24 HOURS
