SELECT line_id, line.product_code, staged_at, product_quantity AS received,
       count(quantity) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       CASE WHEN received > 0 THEN units_sold / received END AS sell_through
FROM new_products AS line
LEFT JOIN shop_sales AS sale
    ON sale.product_code = line.product_code
    AND sales_date >= staged_at AND sales_date < staged_at + INTERVAL 168 HOURS
GROUP BY line_id, line.product_code, staged_at, product_quantity
