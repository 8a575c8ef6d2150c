WITH targets AS (
    SELECT * FROM (VALUES
        ('products', 1, false), ('customers', 2, true), ('shops', 3, false),
        ('staff', 4, true), ('shop_sales', 5, true)
    ) AS t(table_name, load_order, has_ids)
),
batches AS (
    SELECT load_order, bool_or(faulty) AS refused, count(*) AS lines
    FROM (
        SELECT 1 AS load_order, batch_id, faulty FROM typed_product_feed
        UNION ALL SELECT 2 AS load_order, batch_id, faulty FROM typed_customer_feed
        UNION ALL SELECT 3 AS load_order, batch_id, faulty FROM typed_shop_feed
        UNION ALL SELECT 4 AS load_order, batch_id, faulty FROM typed_staff_feed
        UNION ALL SELECT 5 AS load_order, batch_id, faulty FROM typed_sales_feed
    )
    GROUP BY load_order, batch_id
)
SELECT table_name, load_order,
       coalesce(sum(lines) FILTER (NOT refused), 0)::BIGINT AS rows_loaded,
       coalesce(sum(lines) FILTER (refused), 0)::BIGINT AS rows_refused,
       count(*) FILTER (refused) AS batches_refused,
       sum(lines) FILTER (has_ids AND NOT refused)::BIGINT AS max_id
FROM targets LEFT JOIN batches USING (load_order)
GROUP BY table_name, load_order
