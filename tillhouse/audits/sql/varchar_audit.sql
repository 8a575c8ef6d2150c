SELECT 'customer_feed' AS table_name, 'customer_postal' AS column_name, 15 AS max_length,
       count(*) FILTER (size > 15) AS too_long, max(size)::INTEGER AS longest
FROM (SELECT length(rtrim(customer_postal, ' ')) AS size FROM customer_feed)
UNION ALL
SELECT 'shop_feed' AS table_name, 'shop_id' AS column_name, 20 AS max_length,
       count(*) FILTER (size > 20) AS too_long, max(size)::INTEGER AS longest
FROM (SELECT length(rtrim(shop_id, ' ')) AS size FROM shop_feed)
UNION ALL
SELECT 'shop_feed' AS table_name, 'shop_postcode' AS column_name, 15 AS max_length,
       count(*) FILTER (size > 15) AS too_long, max(size)::INTEGER AS longest
FROM (SELECT length(rtrim(shop_postcode, ' ')) AS size FROM shop_feed)
UNION ALL
SELECT 'shop_feed' AS table_name, 'shop_email' AS column_name, 30 AS max_length,
       count(*) FILTER (size > 30) AS too_long, max(size)::INTEGER AS longest
FROM (SELECT length(rtrim(shop_id || '@example.com', ' ')) AS size FROM shop_feed)
UNION ALL
SELECT 'staff_feed' AS table_name, 'shop_id' AS column_name, 20 AS max_length,
       count(*) FILTER (size > 20) AS too_long, max(size)::INTEGER AS longest
FROM (SELECT length(rtrim(shop_id, ' ')) AS size FROM staff_feed)
UNION ALL
SELECT 'sales_feed' AS table_name, 'shop_id' AS column_name, 20 AS max_length,
       count(*) FILTER (size > 20) AS too_long, max(size)::INTEGER AS longest
FROM (SELECT length(rtrim(shop_id, ' ')) AS size FROM sales_feed)
