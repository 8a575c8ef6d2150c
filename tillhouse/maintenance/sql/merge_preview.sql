WITH sides AS (
    SELECT product_code, NULL AS batch_no, product_quantity FROM products
    UNION ALL
    SELECT product_code, batch_no, product_quantity FROM new_products
)
SELECT product_code,
       CASE count(batch_no) WHEN 0 THEN 'target_only' WHEN count(*) THEN 'source_only'
            ELSE 'matched' END AS side,
       count(*) - count(batch_no) AS stored_rows,
       count(batch_no) AS staged_lines,
       coalesce(sum(product_quantity) FILTER (batch_no IS NULL), 0)::BIGINT AS stored_quantity,
       coalesce(sum(product_quantity) FILTER (batch_no IS NOT NULL), 0)::BIGINT AS staged_quantity,
       count(batch_no) > count(DISTINCT batch_no) AS repeated_in_batch
FROM sides
GROUP BY product_code
