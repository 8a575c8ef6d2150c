-- The typed lines of the staff feed's sound batches.
SELECT * EXCLUDE (faulty)
FROM typed_staff_feed
WHERE batch_id NOT IN (SELECT batch_id FROM typed_staff_feed WHERE faulty)
