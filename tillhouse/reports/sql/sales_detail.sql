SELECT * REPLACE (total_amount::DOUBLE AS total_amount)
FROM sales_view
