SELECT year, month, total::DOUBLE AS total_sales,
       round(total - lag(total) OVER months)::DOUBLE
           / nullif(lag(total) OVER months, 0)::DOUBLE AS month_growth
FROM month_totals
WINDOW months AS (ORDER BY year NULLS FIRST, month_of_sale)
QUALIFY year IS NOT NULL AND lead(year) OVER months IS NULL
