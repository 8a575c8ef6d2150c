SELECT min(sales_id) AS sales_id, sales_date, product_code, quantity, customer_id, staff_id,
       shop_id, count(*) AS copies
FROM shop_sales
GROUP BY ALL
