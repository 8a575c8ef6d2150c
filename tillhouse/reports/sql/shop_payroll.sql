WITH pay AS (
    SELECT shop_id, count(*) AS heads, sum(salary) AS wages, median(salary::DOUBLE) AS median_salary
    FROM staff
    WHERE status = 'Active'
    GROUP BY ALL
),
takings AS (
    SELECT shop_id, sum(amount) AS total FROM sale_lines WHERE year(sales_date) = 2025 GROUP BY ALL
)
SELECT shop_id, coalesce(heads, 0) AS headcount, coalesce(wages, 0)::DOUBLE AS payroll,
       median_salary, coalesce(total, 0)::DOUBLE AS revenue,
       revenue / heads AS revenue_per_head, payroll / nullif(revenue, 0) AS payroll_ratio
FROM (SELECT DISTINCT shop_id FROM shops)
LEFT JOIN pay USING (shop_id)
LEFT JOIN takings USING (shop_id)
