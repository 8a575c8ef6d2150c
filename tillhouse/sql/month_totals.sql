-- Revenue from known customers per month, undated sales included.
SELECT
    year(sales_date)::INTEGER AS year,
    month(sales_date)::INTEGER AS month_of_sale,
    strftime(sales_date, '%b') AS month,
    sum(quantity * product_price::DECIMAL(24, 2)) AS total
FROM shop_sales JOIN products USING (product_code) JOIN customers USING (customer_id)
GROUP BY ALL
