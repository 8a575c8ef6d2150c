-- The ids are those given when all lines arrive in one micro-batch.
SELECT line_id,
       (SELECT coalesce(max(sales_id), 0) FROM shop_sales) + row_number() OVER (ORDER BY line_id)
           AS sales_id,
       * EXCLUDE (line_id, batch_id, faulty)
FROM (SELECT DISTINCT * FROM typed_sales_feed WHERE NOT faulty)
