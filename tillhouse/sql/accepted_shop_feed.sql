-- The typed lines of the shop feed's sound batches.
SELECT * EXCLUDE (faulty)
FROM typed_shop_feed
WHERE batch_id NOT IN (SELECT batch_id FROM typed_shop_feed WHERE faulty)
