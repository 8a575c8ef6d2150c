SELECT * FROM products
UNION ALL
SELECT * EXCLUDE (line_id, batch_id) FROM accepted_product_feed
