WITH history AS (
    SELECT customer_id, (DATE '2026-02-28' - max(sales_date)::DATE)::INTEGER AS recency_days,
           count(DISTINCT sales_date::DATE) AS purchase_days, sum(amount) AS total,
           count(*) OVER () AS n
    FROM sale_lines JOIN customers USING (customer_id)
    WHERE sales_date < DATE '2026-03-01'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, purchase_days, total::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // n)::INTEGER AS m_score
FROM history
