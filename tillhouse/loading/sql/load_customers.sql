SELECT * FROM customers
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY line_id),
       * EXCLUDE (line_id, batch_id)
FROM accepted_customer_feed
