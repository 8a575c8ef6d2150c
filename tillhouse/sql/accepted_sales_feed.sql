-- The typed lines of the sales feed's sound batches.
SELECT * EXCLUDE (faulty)
FROM typed_sales_feed
WHERE batch_id NOT IN (SELECT batch_id FROM typed_sales_feed WHERE faulty)
