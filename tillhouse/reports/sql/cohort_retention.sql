WITH active AS (
    SELECT customer_id, date_trunc('month', sales_date) AS bought_in,
           min(date_trunc('month', sales_date)) OVER (PARTITION BY customer_id) AS cohort
    FROM shop_sales JOIN customers USING (customer_id)
    WHERE sales_date IS NOT NULL AND quantity > 0
),
sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, bought_in)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM active JOIN sizes USING (cohort)
GROUP BY cohort, bought_in, cohort_size
