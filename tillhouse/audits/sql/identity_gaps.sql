WITH ids (table_name, id) AS (
    SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'staff', staff_id FROM staff
    UNION ALL SELECT 'shop_sales', sales_id FROM shop_sales
),
neighbours AS (
    SELECT *, lag(id) OVER (PARTITION BY table_name ORDER BY id) AS previous FROM ids
)
SELECT table_name, previous + 1 AS gap_start, id - 1 AS gap_end, id - previous - 1 AS missing_ids
FROM neighbours
WHERE id - previous > 1
