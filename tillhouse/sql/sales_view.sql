-- Each sale with all four of its dimensions.
SELECT
    sales_id, sales_date, customer_name, product_code, product_description, quantity,
    quantity * product_price::DECIMAL(24, 2) AS total_amount, staff_name, shop_name
FROM shop_sales
JOIN products USING (product_code)
JOIN customers USING (customer_id)
JOIN shops USING (shop_id)
JOIN staff USING (staff_id)
