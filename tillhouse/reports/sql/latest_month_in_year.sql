SELECT year, month, total::DOUBLE AS total_sales,
       round(total - lag(total) OVER months)::DOUBLE
           / nullif(lag(total) OVER months, 0)::DOUBLE AS month_growth
FROM month_totals
WHERE year IS NOT NULL
WINDOW months AS (PARTITION BY year ORDER BY month_of_sale)
QUALIFY lead(year) OVER months IS NULL
