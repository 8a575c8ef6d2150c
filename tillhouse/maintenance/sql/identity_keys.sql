SELECT sales_id, sales_date,
       row_number() OVER (ORDER BY sales_date NULLS LAST, sales_id) AS new_sales_id
FROM shop_sales
