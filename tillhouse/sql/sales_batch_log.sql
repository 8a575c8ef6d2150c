-- What becomes of each batch of the sales feed when ids are given in batch order.
WITH batches AS (
    SELECT batch_id, bool_or(faulty) AS refused, count(*) AS feed_rows,
           CASE WHEN refused THEN 0 ELSE feed_rows END AS stored_rows
    FROM typed_sales_feed
    GROUP BY batch_id
),
numbered AS (
    SELECT *, (SELECT coalesce(max(sales_id), 0) FROM shop_sales)
              + sum(stored_rows) OVER (ORDER BY batch_id) AS last_id
    FROM batches
)
SELECT batch_id, CASE WHEN refused THEN 'refused' ELSE 'loaded' END AS outcome,
       feed_rows, stored_rows,
       CASE WHEN NOT refused THEN last_id - stored_rows + 1 END::BIGINT AS first_sales_id,
       CASE WHEN NOT refused THEN last_id END::BIGINT AS last_sales_id
FROM numbered
