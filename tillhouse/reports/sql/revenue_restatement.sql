WITH staged AS (
    SELECT product_code, last(product_price ORDER BY batch_no, line_id) AS staged_price
    FROM new_products
    GROUP BY product_code
),
restated AS (
    SELECT *, quantity * coalesce(staged_price, product_price)::DECIMAL(24, 2) AS new_amount
    FROM sale_lines JOIN customers USING (customer_id) LEFT JOIN staged USING (product_code)
    WHERE sales_date IS NOT NULL
)
SELECT year(sales_date)::INTEGER AS year, month(sales_date)::INTEGER AS month_of_sale,
       sum(amount)::DOUBLE AS total_before,
       sum(new_amount)::DOUBLE AS total_after,
       sum(new_amount - amount)::DOUBLE AS difference,
       count(*) FILTER (staged_price != product_price) AS repriced_lines
FROM restated
GROUP BY ALL
