-- The typed lines of the product feed's sound batches.
SELECT * EXCLUDE (faulty)
FROM typed_product_feed
WHERE batch_id NOT IN (SELECT batch_id FROM typed_product_feed WHERE faulty)
