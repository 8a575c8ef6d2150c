WITH shop_lines AS (
    SELECT *, shop_id || '@example.com' AS shop_email FROM shop_feed
),
sent (table_name, line_id, batch_id, line) AS (
    SELECT 'product_feed', line_id, batch_id, to_json(line) FROM product_feed AS line
    UNION SELECT 'customer_feed', line_id, batch_id, to_json(line) FROM customer_feed AS line
    UNION SELECT 'shop_feed', line_id, batch_id, to_json(line) FROM shop_lines AS line
    UNION SELECT 'staff_feed', line_id, batch_id, to_json(line) FROM staff_feed AS line
    UNION SELECT 'sales_feed', line_id, batch_id, to_json(line) FROM sales_feed AS line
),
typed (table_name, line_id, batch_id, converted) AS (
    SELECT 'product_feed', line_id, batch_id, to_json(line) FROM typed_product_feed AS line
    UNION SELECT 'customer_feed', line_id, batch_id, to_json(line) FROM typed_customer_feed AS line
    UNION SELECT 'shop_feed', line_id, batch_id, to_json(line) FROM typed_shop_feed AS line
    UNION SELECT 'staff_feed', line_id, batch_id, to_json(line) FROM typed_staff_feed AS line
    UNION SELECT 'sales_feed', line_id, batch_id, to_json(line) FROM typed_sales_feed AS line
),
cells AS (
    SELECT *, unnest(json_keys(line)) AS column_name
    FROM sent JOIN typed USING (table_name, line_id, batch_id)
)
SELECT table_name, line_id, column_name, batch_id,
       CASE WHEN (line ->> column_name) IS NULL THEN 'missing'
            WHEN column_name IN ('customer_postal', 'shop_id', 'shop_postcode', 'shop_email')
            THEN 'too_long' ELSE 'malformed' END AS fault,
       line ->> column_name AS raw_value
FROM cells
WHERE (converted ->> column_name) IS NULL
  AND (raw_value IS NOT NULL OR (table_name != 'sales_feed' AND column_name != 'shop_email'))
