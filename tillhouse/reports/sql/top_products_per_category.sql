WITH totals AS (
    SELECT strftime(sales_date, '%Y-%m') AS sale_month, product_category, product_code,
           sum(quantity)::BIGINT AS units, sum(amount) AS total
    FROM sale_lines
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
)
SELECT sale_month, product_category, (row_number() OVER best)::INTEGER AS place, product_code,
       units, total::DOUBLE AS revenue
FROM totals
WINDOW best AS (PARTITION BY sale_month, product_category ORDER BY total DESC, product_code)
QUALIFY place <= 5
