WITH totals AS (
    SELECT shop_id, year(sales_date)::INTEGER AS year, month(sales_date)::INTEGER AS month_of_sale,
           sum(amount) AS total
    FROM sale_lines JOIN customers USING (customer_id)
    WHERE sales_date IS NOT NULL AND shop_id IS NOT NULL
    GROUP BY ALL
)
SELECT shop_id, year, month_of_sale, total::DOUBLE AS total_sales,
       round(total - lag(total) OVER months)::DOUBLE
           / nullif(lag(total) OVER months, 0)::DOUBLE AS month_growth
FROM totals
WINDOW months AS (PARTITION BY shop_id ORDER BY year, month_of_sale)
