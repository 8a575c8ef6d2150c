SELECT *, if(sales_date < '2024-01-01', 'archive', 'fact') AS stored_in
FROM shop_sales
