WITH marked AS (
    SELECT *, sales_date > lag(sales_date) OVER visitor + INTERVAL 30 MINUTES AS opens
    FROM shop_sales
    WHERE customer_id IS NOT NULL AND shop_id IS NOT NULL AND sales_date IS NOT NULL
    WINDOW visitor AS (PARTITION BY customer_id, shop_id ORDER BY sales_date)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER visitor AS visit
    FROM marked
    WINDOW visitor AS (PARTITION BY customer_id, shop_id ORDER BY sales_date)
)
SELECT customer_id, shop_id, min(sales_date) AS visit_start, max(sales_date) AS visit_end,
       count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM numbered
GROUP BY customer_id, shop_id, visit
