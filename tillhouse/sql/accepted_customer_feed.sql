-- The typed lines of the customer feed's sound batches.
SELECT * EXCLUDE (faulty)
FROM typed_customer_feed
WHERE batch_id NOT IN (SELECT batch_id FROM typed_customer_feed WHERE faulty)
