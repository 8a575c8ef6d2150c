SELECT * EXCLUDE (stored_rows) FROM sales_batch_log
