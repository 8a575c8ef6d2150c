WITH both_sides AS (
    SELECT false AS fed, sales_date, product_code, quantity, customer_id FROM shop_sales
    UNION ALL
    SELECT true, sales_date, product_code, quantity, customer_id FROM accepted_sales_feed
),
amounts AS (
    SELECT fed, sales_date, quantity * product_price::DECIMAL(24, 2) AS amount
    FROM both_sides JOIN products USING (product_code) JOIN customers USING (customer_id)
    WHERE sales_date IS NOT NULL AND quantity IS NOT NULL
)
SELECT year(sales_date)::INTEGER AS year, month(sales_date)::INTEGER AS month_of_sale,
       sum(amount) FILTER (NOT fed)::DOUBLE AS total_before,
       sum(amount) FILTER (fed)::DOUBLE AS total_added,
       sum(amount)::DOUBLE AS total_after
FROM amounts
GROUP BY ALL
