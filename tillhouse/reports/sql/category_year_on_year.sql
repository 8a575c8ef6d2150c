WITH totals AS (
    SELECT product_category,
           year(sales_date)::INTEGER AS year, month(sales_date)::INTEGER AS month_of_sale,
           sum(amount) AS total
    FROM sale_lines
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
),
year_before AS (
    SELECT product_category, year + 1 AS year, month_of_sale, total AS earlier FROM totals
)
SELECT product_category, year, month_of_sale, total::DOUBLE AS revenue,
       (sum(total) OVER this_year)::DOUBLE AS year_to_date,
       earlier::DOUBLE AS revenue_last_year,
       (total - earlier)::DOUBLE / nullif(earlier, 0)::DOUBLE AS year_growth
FROM totals LEFT JOIN year_before USING (product_category, year, month_of_sale)
WINDOW this_year AS (PARTITION BY product_category, year ORDER BY month_of_sale)
