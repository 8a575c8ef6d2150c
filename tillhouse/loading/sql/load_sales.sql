SELECT * FROM shop_sales
UNION ALL
SELECT (SELECT coalesce(max(sales_id), 0) FROM shop_sales) + row_number() OVER (ORDER BY line_id),
       * EXCLUDE (line_id, batch_id)
FROM accepted_sales_feed
