SELECT * FROM staff
UNION ALL
SELECT (SELECT coalesce(max(staff_id), 0) FROM staff) + row_number() OVER (ORDER BY line_id),
       * EXCLUDE (line_id, batch_id)
FROM accepted_staff_feed
