SELECT * FROM shops
UNION ALL
SELECT * EXCLUDE (line_id, batch_id) FROM accepted_shop_feed
